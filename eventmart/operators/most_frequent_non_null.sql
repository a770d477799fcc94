-- Per visitor and attribute, the most frequent non-NULL value, ties to the smallest.
WITH attribute_values AS (
    SELECT user_pseudo_id, 'page_title' AS attribute,
           CASE WHEN event_name = 'page_view' THEN page_title END AS value
    FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'device_category', device_category FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'platform', platform FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'geo_country', geo_country FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'geo_city', geo_city FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'device_browser', device_browser FROM curated_events
    UNION ALL SELECT user_pseudo_id, 'device_os', device_os FROM curated_events
),
counted AS (
    SELECT user_pseudo_id, attribute, value, count(*) FILTER (WHERE value IS NOT NULL) AS n
    FROM attribute_values
    GROUP BY user_pseudo_id, attribute, value
)
SELECT user_pseudo_id, attribute, value
FROM (
    SELECT user_pseudo_id, attribute, value,
           row_number() OVER (PARTITION BY user_pseudo_id, attribute
                              ORDER BY n DESC, value ASC NULLS LAST) AS rn
    FROM counted
) AS r
WHERE rn = 1
