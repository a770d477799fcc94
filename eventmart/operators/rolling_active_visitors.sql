-- Per day: distinct visitors that day, in the trailing 7 and 28 days.
WITH pairs AS (
    SELECT DISTINCT user_pseudo_id, event_date FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
),
days AS (SELECT DISTINCT event_date AS d FROM pairs)
SELECT d AS event_date,
       CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE event_date = d) AS BIGINT) AS dau,
       CAST(count(DISTINCT user_pseudo_id) FILTER (WHERE event_date > d - 7) AS BIGINT) AS wau,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS mau
FROM days JOIN pairs ON pairs.event_date BETWEEN days.d - 27 AND days.d
GROUP BY d
