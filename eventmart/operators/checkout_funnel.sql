-- Per session day: sessions reaching each checkout step and the view-to-purchase rate.
WITH s AS (
    SELECT user_pseudo_id, session_id, min(event_date) AS session_date,
           max(CASE WHEN event_name = 'view_item' THEN 1 ELSE 0 END) AS viewed_item,
           max(CASE WHEN event_name = 'add_to_cart' THEN 1 ELSE 0 END) AS added_to_cart,
           max(CASE WHEN event_name = 'begin_checkout' THEN 1 ELSE 0 END) AS began_checkout,
           max(CASE WHEN purchase_revenue_usd > 0 THEN 1 ELSE 0 END) AS purchased
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
    GROUP BY user_pseudo_id, session_id
)
SELECT session_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(viewed_item) AS BIGINT) AS viewed_item, CAST(sum(added_to_cart) AS BIGINT) AS added_to_cart,
       CAST(sum(began_checkout) AS BIGINT) AS began_checkout, CAST(sum(purchased) AS BIGINT) AS purchased,
       CASE WHEN sum(viewed_item) > 0
            THEN count(*) FILTER (WHERE viewed_item = 1 AND purchased = 1) / CAST(sum(viewed_item) AS DOUBLE)
       END AS view_to_purchase_rate
FROM s
GROUP BY session_date
