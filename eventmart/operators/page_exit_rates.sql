-- Per page: views in sessions, entrances, exits and exits per view.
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
),
per_page AS (SELECT page_location, count(*) AS pageviews FROM views GROUP BY page_location),
entrances AS (SELECT page_location, count(*) AS n FROM ranked WHERE first_rank = 1 GROUP BY page_location),
exits AS (SELECT page_location, count(*) AS n FROM ranked WHERE last_rank = 1 GROUP BY page_location)
SELECT p.page_location, CAST(p.pageviews AS BIGINT) AS pageviews,
       CAST(coalesce(en.n, 0) AS BIGINT) AS entrances, CAST(coalesce(ex.n, 0) AS BIGINT) AS exits,
       coalesce(ex.n, 0) / CAST(p.pageviews AS DOUBLE) AS exit_rate
FROM per_page AS p
LEFT JOIN entrances AS en USING (page_location)
LEFT JOIN exits AS ex USING (page_location)
