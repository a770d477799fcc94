-- Parameter keys by export and event name, with filled value slots.
WITH entries AS (
    SELECT 'raw_web_events' AS source, event_name, rid, p.key AS param_key, p.value AS v
    FROM (SELECT event_name, row_number() OVER () AS rid, unnest(event_params) AS p FROM raw_web_events)
    UNION ALL
    SELECT 'raw_app_events', event_name, rid, p.key, p.value
    FROM (SELECT event_name, row_number() OVER () AS rid, unnest(event_params) AS p FROM raw_app_events)
)
SELECT source, event_name, param_key,
       CAST(count(DISTINCT rid) AS BIGINT) AS events,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(v.string_value) AS BIGINT) AS string_values,
       CAST(count(v.int_value) AS BIGINT) AS int_values,
       CAST(count(v.double_value) AS BIGINT) AS double_values
FROM entries
GROUP BY ALL
