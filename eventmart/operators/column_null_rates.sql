-- NULL rows of each curated column.
SELECT column_name, CAST(null_rows AS BIGINT) AS null_rows,
       CAST((SELECT count(*) FROM curated_events) AS BIGINT) AS rows
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM curated_events)
    ON COLUMNS(*) INTO NAME column_name VALUE null_rows
) AS u
