-- Visitors with a purchase whose net revenue is not positive.
SELECT user_pseudo_id,
       coalesce(sum(purchase_revenue_usd) FILTER (WHERE purchase_revenue_usd > 0), 0) AS gross,
       sum(coalesce(purchase_revenue_usd, 0)) AS net
FROM curated_events
GROUP BY user_pseudo_id
HAVING count(*) FILTER (WHERE purchase_revenue_usd > 0) > 0
   AND NOT sum(coalesce(CAST(purchase_revenue_usd AS DECIMAL(22,10)), 0)) > 0
