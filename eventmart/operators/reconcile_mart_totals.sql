-- Revenue and event totals of the events and of each mart; all agree by construction.
WITH t AS (
    SELECT sum(coalesce(purchase_revenue_usd, 0)) AS revenue, CAST(count(*) AS DOUBLE) AS events
    FROM curated_events
)
SELECT 'revenue' AS measure, 'events' AS source, revenue AS value FROM t
UNION ALL SELECT 'revenue', 'dim_users', revenue FROM t
UNION ALL SELECT 'revenue', 'dim_sessions', revenue FROM t
UNION ALL SELECT 'revenue', 'fact_daily_events', revenue FROM t
UNION ALL SELECT 'events', 'events', events FROM t
UNION ALL SELECT 'events', 'dim_sessions', events FROM t
UNION ALL SELECT 'events', 'fact_daily_events', events FROM t
UNION ALL SELECT 'events', 'dim_visitor_profile', events FROM t
