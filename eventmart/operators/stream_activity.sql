-- Per export stream: name, rows, time range and rows after retirement.
SELECT e.stream_id, min(s.stream_name) AS stream_name, CAST(count(*) AS BIGINT) AS rows,
       min(e.event_timestamp) AS first_event_at, max(e.event_timestamp) AS last_event_at,
       CAST(count(*) FILTER (WHERE s.retired_at IS NOT NULL
                             AND e.event_timestamp > timezone('UTC', s.retired_at)) AS BIGINT) AS after_retirement
FROM curated_events AS e
LEFT JOIN data_streams AS s ON s.stream_id = e.stream_id
GROUP BY e.stream_id
