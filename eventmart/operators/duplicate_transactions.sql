-- Transactions on two or more positive-revenue rows.
SELECT transaction_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       sum(purchase_revenue_usd) AS revenue
FROM curated_events
WHERE purchase_revenue_usd > 0 AND transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) >= 2
