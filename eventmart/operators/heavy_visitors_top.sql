-- The twenty visitors with the most events and their share of all events.
WITH per AS (
    SELECT user_pseudo_id, count(*) AS events, count(DISTINCT session_id) AS sessions,
           count(DISTINCT event_date) AS active_days
    FROM curated_events
    WHERE user_pseudo_id IS NOT NULL
    GROUP BY user_pseudo_id
),
total AS (SELECT sum(events) AS n FROM per)
SELECT CAST(rank AS INTEGER) AS rank, user_pseudo_id, CAST(events AS BIGINT) AS events,
       CAST(sessions AS BIGINT) AS sessions, CAST(active_days AS BIGINT) AS active_days,
       events / CAST(n AS DOUBLE) AS share
FROM (
    SELECT per.*, total.n, row_number() OVER (ORDER BY events DESC, user_pseudo_id ASC) AS rank
    FROM per CROSS JOIN total
) AS r
WHERE rank <= 20
