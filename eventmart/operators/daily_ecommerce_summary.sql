-- Per day: purchases, refunds, gross, refunded and net revenue, transactions and items.
SELECT event_date,
       CAST(count(*) FILTER (WHERE event_name = 'purchase') AS BIGINT) AS purchases,
       CAST(count(*) FILTER (WHERE event_name = 'refund') AS BIGINT) AS refunds,
       coalesce(sum(purchase_revenue_usd) FILTER (WHERE purchase_revenue_usd > 0), 0) AS gross_revenue,
       coalesce(-sum(purchase_revenue_usd) FILTER (WHERE purchase_revenue_usd < 0), 0) AS refunded,
       sum(coalesce(purchase_revenue_usd, 0)) AS net_revenue,
       CAST(count(DISTINCT CASE WHEN purchase_revenue_usd > 0 THEN transaction_id END) AS BIGINT) AS transactions,
       CAST(coalesce(sum(total_item_quantity) FILTER (WHERE purchase_revenue_usd > 0), 0) AS BIGINT) AS items
FROM curated_events
GROUP BY event_date
