-- Per session: first and last event time, duration and events.
SELECT user_pseudo_id, session_id, min(event_timestamp) AS first_event_at,
       max(event_timestamp) AS last_event_at,
       CAST(epoch(max(event_timestamp)) - epoch(min(event_timestamp)) AS BIGINT) AS duration_sec,
       CAST(count(*) AS BIGINT) AS events
FROM curated_events
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY user_pseudo_id, session_id
