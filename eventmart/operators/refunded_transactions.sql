-- Transactions with a refund row: purchased, refunded, net, full refund and visitors.
WITH t AS (
    SELECT transaction_id,
           coalesce(sum(purchase_revenue_usd) FILTER (WHERE purchase_revenue_usd > 0), 0) AS purchased,
           coalesce(-sum(purchase_revenue_usd) FILTER (WHERE purchase_revenue_usd < 0), 0) AS refunded,
           count(DISTINCT user_pseudo_id) AS visitors
    FROM curated_events
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
    HAVING count(*) FILTER (WHERE purchase_revenue_usd < 0) > 0
)
SELECT transaction_id, purchased, refunded, purchased - refunded AS net,
       abs(purchased - refunded) < 0.005 AS fully_refunded, CAST(visitors AS BIGINT) AS visitors
FROM t
