-- Visitors waited for at each number of days, counted one number at a time.
WITH e AS (
    SELECT user_pseudo_id AS v, event_date AS d, traffic_source, traffic_medium, traffic_campaign
    FROM curated_events WHERE user_pseudo_id IS NOT NULL AND event_date IS NOT NULL
), touches AS (
    SELECT v, traffic_medium AS medium,
           row_number() OVER (PARTITION BY v ORDER BY d, traffic_source NULLS LAST, traffic_medium NULLS LAST, traffic_campaign NULLS LAST) AS place
    FROM e
), days AS (
    SELECT v, min(d) AS first, list_sort(list(DISTINCT d))[2] AS second FROM e GROUP BY v
), waits AS (
    SELECT medium, second IS NOT NULL AS came, date_diff('day', first, coalesce(second, (SELECT max(d) FROM e))) AS days
    FROM days JOIN touches USING (v) WHERE place = 1
), steps AS (
    SELECT w.medium, w.days, (SELECT count(*) FROM waits AS r WHERE r.medium IS NOT DISTINCT FROM w.medium AND r.days >= w.days) AS at_risk,
           count(*) AS returned
    FROM waits AS w WHERE came GROUP BY w.medium, w.days
)
SELECT medium, CAST(days AS INT) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY medium ORDER BY days) AS still_away
FROM steps
