-- Events and distinct visitors per UTC hour and event name.
SELECT date_trunc('hour', event_timestamp) AS hour, event_name,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors
FROM curated_events
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
