-- Raw rows failing validation, one row per failed rule.
WITH raw AS (
    SELECT 'raw_web_events' AS source, event_timestamp, event_date, user_pseudo_id FROM raw_web_events
    UNION ALL
    SELECT 'raw_app_events', event_timestamp, event_date, user_pseudo_id FROM raw_app_events
)
SELECT source, event_timestamp, event_date, user_pseudo_id, 'bad_event_date' AS reason
FROM raw
WHERE NOT coalesce(regexp_full_match(event_date, '[0-9]{8}')
                   AND try_strptime(event_date, '%Y%m%d') IS NOT NULL, false)
UNION ALL
SELECT source, event_timestamp, event_date, user_pseudo_id, 'missing_visitor'
FROM raw
WHERE user_pseudo_id IS NULL
