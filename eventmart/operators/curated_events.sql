-- Curated events of both exports, in DuckDB SQL: the flatten job's rows,
-- one per raw row. {web} and {app} name the raw relations to flatten.
WITH stream_keys AS (
    SELECT stream_id, min(session_param_key) AS session_param_key
    FROM data_streams
    GROUP BY stream_id
),
web_rows AS (
    SELECT
        CASE WHEN regexp_full_match(w.event_date, '[0-9]{{8}}')
             THEN CAST(try_strptime(w.event_date, '%Y%m%d') AS DATE) END AS event_date,
        make_timestamp((w.event_timestamp // 1000000) * 1000000) AS event_timestamp,
        w.event_name,
        w.event_value_in_usd,
        w.is_active_user,
        w.user_id,
        w.user_pseudo_id,
        make_timestamp((w.user_first_touch_timestamp // 1000000) * 1000000) AS user_first_touch_timestamp,
        w.user_ltv.revenue AS user_ltv_revenue,
        w.user_ltv.currency AS user_ltv_currency,
        list_filter(w.event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
        list_filter(w.event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(w.event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
        list_filter(w.event_params, lambda p: p.key = coalesce(k.session_param_key, 'session_id'))[1].value.int_value AS session_id,
        list_filter(w.event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
        list_filter(w.event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
        w.device.category AS device_category,
        w.device.operating_system AS device_os,
        w.device.browser AS device_browser,
        w.device.language AS device_language,
        w.device.web_info.hostname AS hostname,
        w.geo.country AS geo_country,
        w.geo.region AS geo_region,
        w.geo.city AS geo_city,
        w.geo.continent AS geo_continent,
        w.traffic_source.source AS traffic_source,
        w.traffic_source.medium AS traffic_medium,
        w.traffic_source.name AS traffic_campaign,
        w.platform,
        w.stream_id,
        w.ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd,
        w.ecommerce.transaction_id AS transaction_id,
        w.ecommerce.total_item_quantity AS total_item_quantity
    FROM {web} AS w
    LEFT JOIN stream_keys AS k ON k.stream_id = w.stream_id
),
app_rows AS (
    SELECT
        CASE WHEN regexp_full_match(a.event_date, '[0-9]{{8}}')
             THEN CAST(try_strptime(a.event_date, '%Y%m%d') AS DATE) END AS event_date,
        make_timestamp((a.event_timestamp // 1000000) * 1000000) AS event_timestamp,
        a.event_name,
        a.event_value_in_usd,
        a.is_active_user,
        a.user_id,
        a.user_pseudo_id,
        make_timestamp((a.user_first_touch_timestamp // 1000000) * 1000000) AS user_first_touch_timestamp,
        a.user_ltv.revenue AS user_ltv_revenue,
        a.user_ltv.currency AS user_ltv_currency,
        list_filter(a.event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
        list_filter(a.event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(a.event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
        list_filter(a.event_params, lambda p: p.key = coalesce(k.session_param_key, 'session_id'))[1].value.int_value AS session_id,
        list_filter(a.event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
        list_filter(a.event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
        a.device.category AS device_category,
        a.device.operating_system AS device_os,
        CAST(NULL AS VARCHAR) AS device_browser,
        a.device.language AS device_language,
        CAST(NULL AS VARCHAR) AS hostname,
        a.geo.country AS geo_country,
        a.geo.region AS geo_region,
        a.geo.city AS geo_city,
        a.geo.continent AS geo_continent,
        a.traffic_source.source AS traffic_source,
        a.traffic_source.medium AS traffic_medium,
        a.traffic_source.name AS traffic_campaign,
        a.platform,
        a.stream_id,
        a.ecommerce.purchase_revenue_in_usd AS purchase_revenue_usd,
        a.ecommerce.transaction_id AS transaction_id,
        a.ecommerce.total_item_quantity AS total_item_quantity
    FROM {app} AS a
    LEFT JOIN stream_keys AS k ON k.stream_id = a.stream_id
)
SELECT * FROM web_rows
UNION ALL
SELECT * FROM app_rows
