-- Days in both earlier curated data and new exports, with row counts.
WITH prior AS (
    SELECT event_date, count(*) AS prior_rows FROM curated_prior
    WHERE event_date IS NOT NULL GROUP BY event_date
),
fresh AS (
    SELECT event_date, count(*) AS new_rows FROM curated_events
    WHERE event_date IS NOT NULL GROUP BY event_date
)
SELECT event_date, CAST(prior_rows AS BIGINT) AS prior_rows, CAST(new_rows AS BIGINT) AS new_rows
FROM prior JOIN fresh USING (event_date)
