-- Per source, medium and campaign: visitors, sessions, converting sessions and revenue.
WITH per_session AS (
    SELECT traffic_source, traffic_medium, traffic_campaign, user_pseudo_id, session_id,
           sum(coalesce(purchase_revenue_usd, 0)) AS revenue,
           sum(coalesce(CAST(purchase_revenue_usd AS DECIMAL(22,10)), 0)) AS net
    FROM curated_events
    GROUP BY ALL
)
SELECT traffic_source, traffic_medium, traffic_campaign,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       CAST(count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL AND net > 0) AS BIGINT) AS converted_sessions,
       sum(revenue) AS revenue_usd
FROM per_session
GROUP BY ALL
