-- Every event without a session id looked up among the events of its series.
WITH e AS (
    SELECT row_number() OVER () AS n, user_pseudo_id AS v, CAST(epoch(event_timestamp) AS BIGINT) AS s, session_id AS id
    FROM curated_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN s - lag(s) OVER (PARTITION BY v ORDER BY s, n) > 1800 THEN 1 ELSE 0 END AS pause FROM e
), series AS (
    SELECT *, sum(pause) OVER (PARTITION BY v ORDER BY s, n) AS k FROM marked
), repaired AS (
    SELECT v, s, id IS NULL AS was_missing, coalesce(
        id,
        (SELECT min(struct_pack(away := o.s0 - b.s, id := b.id)).id FROM series AS b WHERE b.v = o.v AND b.k = o.k AND b.id IS NOT NULL AND b.s <= o.s0),
        (SELECT min(struct_pack(away := a.s - o.s0, id := a.id)).id FROM series AS a WHERE a.v = o.v AND a.k = o.k AND a.id IS NOT NULL AND a.s > o.s0),
        (SELECT min(f.s) FROM series AS f WHERE f.v = o.v AND f.k = o.k)) AS id
    FROM (SELECT *, s AS s0 FROM series) AS o
)
SELECT v AS user_pseudo_id, id AS session_id, make_timestamp(min(s) * 1000000) AS started_at, make_timestamp(max(s) * 1000000) AS ended_at,
       count(*) AS events, count(*) FILTER (WHERE was_missing) AS restored_events
FROM repaired GROUP BY v, id
