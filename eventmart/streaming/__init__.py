"""Structured Streaming: file-arrival ingest, refresh on arrival and
stateful aggregates with restartable, idempotent outputs."""
