-- Per day: active, new and returning visitors.
WITH pairs AS (
    SELECT DISTINCT user_pseudo_id, event_date FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
),
firsts AS (SELECT user_pseudo_id, min(event_date) AS first_date FROM pairs GROUP BY user_pseudo_id)
SELECT p.event_date,
       CAST(count(*) AS BIGINT) AS active_visitors,
       CAST(count(*) FILTER (WHERE f.first_date = p.event_date) AS BIGINT) AS new_visitors,
       CAST(count(*) FILTER (WHERE f.first_date < p.event_date) AS BIGINT) AS returning_visitors
FROM pairs AS p JOIN firsts AS f USING (user_pseudo_id)
GROUP BY p.event_date
