"""Jobs of (spark, source_dir), the batch pipeline and session helpers."""
