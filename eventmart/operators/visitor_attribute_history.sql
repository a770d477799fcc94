-- Values per second, those that differ from the one before as starts, and all events from each start to the next.
WITH e AS (
    SELECT user_pseudo_id AS v, event_timestamp AS t, attribute, value
    FROM curated_events, LATERAL (VALUES ('geo_country', geo_country), ('device_category', device_category)) AS a(attribute, value)
    WHERE user_pseudo_id IS NOT NULL
), told AS (
    SELECT v, attribute, t, min(value) AS value FROM e WHERE value NOT IN ('(not set)', '(data deleted)') GROUP BY v, attribute, t
), compared AS (
    SELECT *, lag(value) OVER (PARTITION BY v, attribute ORDER BY t) AS before FROM told
), starts AS (
    SELECT v, attribute, t, value, lead(t) OVER (PARTITION BY v, attribute ORDER BY t) AS until
    FROM compared WHERE value IS DISTINCT FROM before
)
SELECT s.v AS user_pseudo_id, s.attribute, s.t AS valid_from, s.until AS valid_to, s.value, count(*) AS events
FROM starts AS s JOIN e ON e.v = s.v AND e.attribute = s.attribute AND e.t >= s.t AND (s.until IS NULL OR e.t < s.until)
GROUP BY s.v, s.attribute, s.t, s.until, s.value
