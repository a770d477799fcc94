-- Per day, the ten most viewed URLs.
SELECT event_date, CAST(rank AS INTEGER) AS rank, page_location, pageviews
FROM (
    SELECT event_date, page_location, pageviews,
           row_number() OVER (PARTITION BY event_date ORDER BY pageviews DESC, page_location ASC) AS rank
    FROM (
        SELECT event_date, page_location, CAST(count(*) AS BIGINT) AS pageviews
        FROM curated_events
        WHERE event_name = 'page_view' AND event_date IS NOT NULL AND page_location IS NOT NULL
        GROUP BY ALL
    ) AS c
) AS r
WHERE rank <= 10
