-- Per session, URLs of the first and last page view in time.
WITH views AS (
    SELECT user_pseudo_id, session_id, event_timestamp, page_location
    FROM curated_events
    WHERE event_name = 'page_view' AND session_id IS NOT NULL
      AND event_timestamp IS NOT NULL AND page_location IS NOT NULL
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_pseudo_id, session_id
                              ORDER BY event_timestamp ASC, page_location ASC) AS first_rank,
           row_number() OVER (PARTITION BY user_pseudo_id, session_id
                              ORDER BY event_timestamp DESC, page_location ASC) AS last_rank
    FROM views
)
SELECT user_pseudo_id, session_id,
       max(page_location) FILTER (WHERE first_rank = 1) AS landing_page,
       max(page_location) FILTER (WHERE last_rank = 1) AS exit_page,
       CAST(count(*) AS BIGINT) AS page_views
FROM ranked
GROUP BY user_pseudo_id, session_id
