-- Weekly retention by the Monday of each visitor's first active week.
WITH weeks AS (
    SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', event_date) AS DATE) AS week
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
),
cohort AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM weeks GROUP BY user_pseudo_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY cohort_week)
SELECT c.cohort_week, CAST(date_diff('day', c.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
       CAST(count(*) AS BIGINT) AS visitors, CAST(s.cohort_size AS BIGINT) AS cohort_size
FROM weeks AS w JOIN cohort AS c USING (user_pseudo_id) JOIN sizes AS s USING (cohort_week)
GROUP BY c.cohort_week, w.week, s.cohort_size
