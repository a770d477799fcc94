"""DataFrame-to-DataFrame jobs over curated events and raw exports, each
with its DuckDB reference SQL (``<query>.sql``) used by the tests."""
