-- Row counts of the five marts as first created (every profile row kept).
SELECT 'dim_users' AS mart, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT 1 FROM curated_events GROUP BY user_pseudo_id)
UNION ALL
SELECT 'dim_sessions', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM curated_events GROUP BY user_pseudo_id, session_id)
UNION ALL
SELECT 'fact_daily_events', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM curated_events
      GROUP BY event_date, event_name, geo_country, geo_city, device_category, platform,
               traffic_source, traffic_medium, traffic_campaign)
UNION ALL
SELECT 'fact_page_performance', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM curated_events WHERE event_name = 'page_view'
      GROUP BY event_date, page_title, page_location, geo_country, device_category, traffic_source)
UNION ALL
SELECT 'dim_visitor_profile', CAST(count(*) AS BIGINT)
FROM (SELECT 1 FROM curated_events GROUP BY user_pseudo_id)
