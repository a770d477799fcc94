WITH known AS (
    SELECT *, epoch(event_timestamp) AS seconds
    FROM curated_events WHERE user_pseudo_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, session_id ORDER BY seconds,
               traffic_source NULLS LAST, traffic_medium NULLS LAST, traffic_campaign NULLS LAST) AS nth
    FROM known WHERE session_id IS NOT NULL
),
bought AS (
    SELECT *, max(purchase_revenue_usd) OVER (PARTITION BY user_pseudo_id, transaction_id) AS revenue,
           row_number() OVER (PARTITION BY user_pseudo_id, transaction_id ORDER BY seconds,
               traffic_source NULLS LAST, traffic_medium NULLS LAST, traffic_campaign NULLS LAST) AS nth
    FROM known WHERE transaction_id IS NOT NULL AND purchase_revenue_usd > 0
),
touches AS (
    SELECT b.user_pseudo_id, b.transaction_id, b.revenue,
           CASE WHEN s.seconds IS NULL THEN b.traffic_source ELSE s.traffic_source END AS traffic_source,
           CASE WHEN s.seconds IS NULL THEN b.traffic_medium ELSE s.traffic_medium END AS traffic_medium,
           CASE WHEN s.seconds IS NULL THEN b.traffic_campaign ELSE s.traffic_campaign END AS traffic_campaign,
           row_number() OVER (w ORDER BY s.seconds, s.session_id) AS from_first,
           row_number() OVER (w ORDER BY s.seconds DESC, s.session_id DESC) AS from_last,
           count(*) OVER w AS n
    FROM (SELECT * FROM bought WHERE nth = 1) b
    LEFT JOIN (SELECT * FROM ranked WHERE nth = 1) s
      ON s.user_pseudo_id = b.user_pseudo_id AND s.seconds <= b.seconds AND s.seconds >= b.seconds - 30 * 86400
    WINDOW w AS (PARTITION BY b.user_pseudo_id, b.transaction_id)
)
SELECT traffic_source, traffic_medium, traffic_campaign,
       sum(CASE WHEN from_first = 1 THEN revenue ELSE 0 END) AS first_touch_usd,
       sum(CASE WHEN from_last = 1 THEN revenue ELSE 0 END) AS last_touch_usd,
       sum(revenue / n) AS linear_usd
FROM touches GROUP BY ALL
