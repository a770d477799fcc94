-- Moves from one page view to the next within sessions.
WITH ordered AS (
    SELECT page_location AS from_page,
           lead(page_location) OVER (PARTITION BY user_pseudo_id, session_id
                                     ORDER BY event_timestamp, page_location) AS to_page
    FROM curated_events
    WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
      AND event_timestamp IS NOT NULL AND page_location IS NOT NULL
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions
FROM ordered
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
