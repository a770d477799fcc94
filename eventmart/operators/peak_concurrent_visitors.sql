-- Visitors present in each second in which a session starts, and at each midnight within a session.
WITH s AS (
    SELECT user_pseudo_id AS v, min(event_timestamp) AS a, max(event_timestamp) AS b
    FROM curated_events WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_pseudo_id, session_id
), moments AS (
    SELECT DISTINCT a AS t FROM s
    UNION
    SELECT unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b, INTERVAL 1 DAY)) FROM s
), present AS (
    SELECT t, count(DISTINCT v) AS visitors FROM moments JOIN s ON t BETWEEN a AND b GROUP BY t
)
SELECT CAST(t AS DATE) AS utc_date, max(visitors) AS peak_visitors, arg_max(t, (visitors, -epoch(t))) AS peak_at
FROM present GROUP BY CAST(t AS DATE)
