-- Per day and referring host: page views, visitors and sessions.
SELECT event_date,
       lower(nullif(regexp_extract(page_referrer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1), '')) AS referrer_host,
       CAST(count(*) AS BIGINT) AS pageviews,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                                THEN user_pseudo_id || '|' || CAST(session_id AS VARCHAR) END) AS BIGINT) AS sessions
FROM curated_events
WHERE event_name = 'page_view'
GROUP BY ALL
