-- Distinct visitors per period, country and device, straight from the events.
WITH seen AS (
    SELECT user_pseudo_id, geo_country, device_category, event_date, min(event_date) OVER () AS first_day
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
), periods AS (
    SELECT 'week' AS period, CAST(date_trunc('week', event_date) AS DATE) AS period_start, * FROM seen
    UNION ALL
    SELECT 'month', CAST(date_trunc('month', event_date) AS DATE), * FROM seen
    UNION ALL
    SELECT 'all', first_day, * FROM seen
)
SELECT period, period_start,
       CASE grouping(geo_country, device_category) WHEN 3 THEN 'all' WHEN 1 THEN 'country' WHEN 2 THEN 'device'
            ELSE 'country and device' END AS audience,
       geo_country, device_category, count(DISTINCT user_pseudo_id) AS visitors
FROM periods
GROUP BY period, period_start, GROUPING SETS ((), (geo_country), (device_category), (geo_country, device_category))
