-- Both exports flattened, one row per raw row.
SELECT * FROM curated_events
