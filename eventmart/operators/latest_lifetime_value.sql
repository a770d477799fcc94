-- Per visitor, lifetime value and currency of the latest event carrying one.
SELECT user_pseudo_id, user_ltv_revenue AS ltv_revenue, user_ltv_currency AS ltv_currency,
       event_timestamp AS as_of
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY user_pseudo_id
        ORDER BY event_timestamp DESC, user_ltv_revenue DESC, user_ltv_currency ASC NULLS LAST) AS rn
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL AND user_ltv_revenue IS NOT NULL
) AS r
WHERE rn = 1
