-- Per country, region and city: visitors, events, revenue and transactions.
SELECT geo_country, geo_region, geo_city,
       CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS visitors,
       CAST(count(*) AS BIGINT) AS events,
       sum(coalesce(purchase_revenue_usd, 0)) AS revenue_usd,
       CAST(count(DISTINCT CASE WHEN purchase_revenue_usd > 0 THEN transaction_id END) AS BIGINT) AS transactions
FROM curated_events
GROUP BY ALL
