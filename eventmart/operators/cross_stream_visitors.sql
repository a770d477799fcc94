-- Signed-in customers in both exports with browser and app-instance counts.
WITH web AS (
    SELECT user_id, count(DISTINCT user_pseudo_id) AS web_visitors, count(*) AS n
    FROM raw_web_events WHERE user_id IS NOT NULL GROUP BY user_id
),
app AS (
    SELECT user_id, count(DISTINCT user_pseudo_id) AS app_instances, count(*) AS n
    FROM raw_app_events WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT user_id, CAST(web_visitors AS BIGINT) AS web_visitors,
       CAST(app_instances AS BIGINT) AS app_instances, CAST(web.n + app.n AS BIGINT) AS events
FROM web JOIN app USING (user_id)
