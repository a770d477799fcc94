-- The 24-column analytics relation over curated events.
SELECT event_date, event_name, user_pseudo_id, user_id,
       CAST(session_id AS VARCHAR) AS session_id,
       page_title, page_location, page_referrer, device_category, device_os, device_browser,
       geo_country, geo_region, geo_city, traffic_source, traffic_medium, traffic_campaign,
       platform, engagement_time_msec, CAST(ga_session_number AS INTEGER) AS ga_session_number,
       purchase_revenue_usd, transaction_id, total_item_quantity, is_active_user
FROM curated_events
