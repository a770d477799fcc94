WITH dated AS (SELECT * FROM curated_events WHERE event_date IS NOT NULL),
counts AS (SELECT stream_id, event_name, event_date, count(*) AS n FROM dated GROUP BY ALL),
series AS (SELECT stream_id, event_name, min(event_date) AS first_date FROM dated GROUP BY ALL),
days AS (
    SELECT stream_id, event_name,
           unnest(generate_series(first_date + 28, (SELECT max(event_date) FROM dated), INTERVAL 1 DAY))::DATE AS event_date
    FROM series
),
compared AS (
    SELECT d.event_date, d.stream_id, d.event_name, coalesce(max(c.n) FILTER (c.event_date = d.event_date), 0) AS events,
           list_sort([coalesce(max(c.n) FILTER (c.event_date = d.event_date - 7), 0),
                      coalesce(max(c.n) FILTER (c.event_date = d.event_date - 14), 0),
                      coalesce(max(c.n) FILTER (c.event_date = d.event_date - 21), 0),
                      coalesce(max(c.n) FILTER (c.event_date = d.event_date - 28), 0)]) AS before
    FROM days d LEFT JOIN counts c USING (stream_id, event_name)
    GROUP BY d.event_date, d.stream_id, d.event_name
),
judged AS (SELECT *, (before[2] + before[3]) / 2.0::DOUBLE AS expected FROM compared)
SELECT event_date, stream_id, event_name, events, expected,
       CASE WHEN events < expected / 2 THEN 'low' ELSE 'high' END AS change
FROM judged WHERE expected >= 10 AND (events < expected / 2 OR events > expected * 2)
