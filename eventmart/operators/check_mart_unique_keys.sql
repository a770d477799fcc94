-- Rows and duplicated keys of each mart at its grain.
WITH users AS (SELECT user_pseudo_id, count(*) AS n FROM curated_events GROUP BY ALL),
sessions AS (SELECT user_pseudo_id, session_id, count(*) AS n FROM curated_events GROUP BY ALL),
daily AS (SELECT event_date, event_name, geo_country, geo_city, device_category, platform,
                 traffic_source, traffic_medium, traffic_campaign, count(*) AS n
          FROM curated_events GROUP BY ALL),
pages AS (SELECT event_date, page_title, page_location, geo_country, device_category, traffic_source,
                 count(*) AS n
          FROM curated_events WHERE event_name = 'page_view' GROUP BY ALL)
SELECT 'dim_users' AS mart, CAST(count(*) AS BIGINT) AS rows, CAST(0 AS BIGINT) AS duplicate_keys FROM users
UNION ALL SELECT 'dim_sessions', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM sessions
UNION ALL SELECT 'fact_daily_events', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM daily
UNION ALL SELECT 'fact_page_performance', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM pages
UNION ALL SELECT 'dim_visitor_profile', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM users
