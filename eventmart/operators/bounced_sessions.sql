-- Sessions with exactly one page-view event and net revenue exactly zero.
SELECT user_pseudo_id, session_id,
       min(event_date) AS session_date,
       CAST(count(*) AS BIGINT) AS total_events
FROM curated_events
GROUP BY user_pseudo_id, session_id
HAVING count(*) FILTER (WHERE event_name = 'page_view') = 1
   AND sum(coalesce(CAST(purchase_revenue_usd AS DECIMAL(22,10)), 0)) = 0
