"""Continuously maintained aggregates over arriving export files.

Each is a stateful streaming query: Spark keeps the per-key aggregate in
its checkpointed state store and, in update mode, emits the keys a
micro-batch changed. No watermark is set, because rows may arrive however
late and must still count under their own day; state therefore grows with
the number of keys (days × names × streams, sessions, or seen rows). For
large state use the RocksDB state store provider, which
``plans.runtime.scale_settings`` selects.

Changed rows go to an idempotent result log (``streaming.results``), read
back as the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.approx import DISTINCT_SIZE, distinct_estimate
from eventmart.operators.flatten import flatten_events
from eventmart.sources.exports import read_data_streams
from eventmart.sources.schemas import CURATED_COLUMNS
from eventmart.streaming.results import latest_by_key, run_to_completion, write_batch
from eventmart.streaming.sources import app_stream, curated_stream, web_stream

DAILY_KEYS = ["event_date", "event_name", "stream_id"]
SESSION_KEYS = ["user_pseudo_id", "session_id"]
VISITOR_KEYS = ["event_date", "stream_id"]


def daily_event_counts(rows: DataFrame) -> DataFrame:
    """Events per (day, event name, stream), NULLs as groups."""
    return rows.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("events"))


def session_totals(rows: DataFrame) -> DataFrame:
    """Per (visitor, session id): events, net revenue, first and last event time."""
    return rows.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce(F.col("purchase_revenue_usd"), F.lit(0.0))).alias("revenue_usd"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"))


def approx_unique_visitors(rows: DataFrame) -> DataFrame:
    """Estimated distinct visitors per (day, stream), from a HyperLogLog++
    sketch kept in state; exact distinct counts are not kept on streams."""
    return (rows.filter(F.col("user_pseudo_id").isNotNull())
            .groupBy(*VISITOR_KEYS)
            .agg(distinct_estimate("user_pseudo_id", DISTINCT_SIZE).alias("visitors")))


def _run_logged(agg: DataFrame, result_root: str, checkpoint: str, available_now: bool,
                processing_time: str | None = None):
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, result_root))
              .option("checkpointLocation", checkpoint))
    if not available_now:
        return (writer.trigger(processingTime=processing_time) if processing_time else writer).start()
    run_to_completion(writer.trigger(availableNow=True).start())
    return None


def maintain_daily_event_counts(spark: SparkSession, web_root: str, app_root: str,
                                streams_path: str, result_root: str, checkpoint: str,
                                available_now: bool = True, processing_time: str | None = None):
    """Keep event counts per day, name and stream up to date as files land."""
    rows = curated_stream(spark, web_root, app_root, streams_path)
    return _run_logged(daily_event_counts(rows), result_root, checkpoint, available_now, processing_time)


def maintain_session_totals(spark: SparkSession, web_root: str, app_root: str,
                            streams_path: str, result_root: str, checkpoint: str,
                            available_now: bool = True, processing_time: str | None = None):
    """Keep per-session totals up to date; late rows update their session."""
    rows = curated_stream(spark, web_root, app_root, streams_path)
    return _run_logged(session_totals(rows), result_root, checkpoint, available_now, processing_time)


def maintain_approx_unique_visitors(spark: SparkSession, web_root: str, app_root: str,
                                    streams_path: str, result_root: str, checkpoint: str,
                                    available_now: bool = True, processing_time: str | None = None):
    """Keep estimated distinct visitors per day and stream up to date."""
    rows = curated_stream(spark, web_root, app_root, streams_path)
    return _run_logged(approx_unique_visitors(rows), result_root, checkpoint, available_now,
                       processing_time)


def read_daily_event_counts(spark: SparkSession, result_root: str) -> DataFrame:
    return latest_by_key(spark, result_root, DAILY_KEYS)


def read_session_totals(spark: SparkSession, result_root: str) -> DataFrame:
    return latest_by_key(spark, result_root, SESSION_KEYS)


def read_approx_unique_visitors(spark: SparkSession, result_root: str) -> DataFrame:
    return latest_by_key(spark, result_root, VISITOR_KEYS)


def _row_digest(raw: DataFrame) -> Column:
    """Digest of every field of a raw row.

    Two raw rows are copies exactly when all fields are equal (NULL equal to
    NULL); the JSON text of the whole row, with its fixed field order and
    explicit nulls, is equal exactly then, and its SHA-256 digest stands in
    for it in the deduplication state (32 bytes per distinct row instead of
    the row itself).
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"}), 256)


def dedupe_stream(spark: SparkSession, web_root: str, app_root: str, streams_path: str) -> DataFrame:
    """Flattened export rows, each distinct raw row once however late its copy arrives.

    Rows are flattened before they are shuffled to find copies, so only the
    curated columns and the digest move, not the nested export.
    """
    streams = read_data_streams(spark, streams_path)
    parts = []
    for raw, source in ((web_stream(spark, web_root), "raw_web_events"),
                        (app_stream(spark, app_root), "raw_app_events")):
        tagged = raw.withColumn("_row_digest", _row_digest(raw))
        flat = flatten_events(tagged, streams, extra={"_source": F.lit(source), "_row_digest": F.col("_row_digest")})
        parts.append(flat.dropDuplicates(["_source", "_row_digest"]))
    return parts[0].unionByName(parts[1]).select(*CURATED_COLUMNS)


def maintain_deduplicated_events(spark: SparkSession, web_root: str, app_root: str,
                                 streams_path: str, output: str, checkpoint: str,
                                 available_now: bool = True, processing_time: str | None = None):
    """Append each distinct raw row's flattened form once to ``output``; the
    seen-row state survives restarts in the checkpoint."""
    writer = (dedupe_stream(spark, web_root, app_root, streams_path)
              .writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("event_date").outputMode("append"))
    if not available_now:
        return (writer.trigger(processingTime=processing_time) if processing_time else writer).start(output)
    run_to_completion(writer.trigger(availableNow=True).start(output))
    return None
