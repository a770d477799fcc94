-- Per day and channel: visitors, sessions, revenue and transactions.
SELECT event_date, traffic_source, traffic_medium, traffic_campaign,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       CAST(count(DISTINCT CASE WHEN user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
                                THEN user_pseudo_id || '|' || CAST(session_id AS VARCHAR) END) AS BIGINT) AS sessions,
       sum(coalesce(purchase_revenue_usd, 0)) AS revenue_usd,
       CAST(count(DISTINCT CASE WHEN purchase_revenue_usd > 0 THEN transaction_id END) AS BIGINT) AS transactions
FROM curated_events
GROUP BY ALL
