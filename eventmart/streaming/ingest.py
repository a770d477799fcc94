"""Streaming ingest of newly landed export files.

``ingest_new_export_files`` appends flattened rows to a day-partitioned
curated folder through the file sink, whose commit log next to the data
makes every micro-batch land exactly once: a restart resumes after the
last committed batch, a replayed batch is not added twice, and readers
only see committed files.

``refresh_marts_on_arrival`` runs the whole pipeline per micro-batch with
``foreachBatch``: the new rows are written to their own ``batch=<id>``
folder (day-partitioned inside, and overwritten if the batch is replayed),
the curated table's partitions are recovered, and the five marts are
rebuilt from all curated data and published together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans.pipeline import refresh_all_marts
from eventmart.plans.runtime import child_names, path_exists
from eventmart.sources import catalog
from eventmart.sources.exports import read_curated
from eventmart.sources.schemas import CURATED_COLUMNS
from eventmart.streaming.results import run_to_completion
from eventmart.streaming.sources import curated_stream


def ingest_new_export_files(spark: SparkSession, web_root: str, app_root: str, streams_path: str,
                            curated_path: str, checkpoint: str, available_now: bool = True,
                            processing_time: str | None = None):
    """Flatten export files as they land and append them to curated data.

    With ``available_now`` the query processes every file present and stops
    (a scheduled run); otherwise it keeps running, triggered every
    ``processing_time`` (such as ``"5 minutes"``) if given, and the active
    query is returned.
    """
    rows = curated_stream(spark, web_root, app_root, streams_path).select(*CURATED_COLUMNS)
    writer = (rows.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("event_date")
              .outputMode("append"))
    if not available_now:
        return (writer.trigger(processingTime=processing_time) if processing_time else writer).start(
            curated_path)
    run_to_completion(writer.trigger(availableNow=True).start(curated_path))
    return None


def read_ingested(spark: SparkSession, curated_path: str) -> DataFrame:
    """Curated rows committed by the streaming ingest."""
    return read_curated(spark, curated_path)


def refresh_marts_on_arrival(spark: SparkSession, web_root: str, app_root: str, streams_path: str,
                             work_root: str, database: str, checkpoint: str,
                             available_now: bool = True, processing_time: str | None = None):
    """On each arrival of export files: flatten them into curated data,
    register new day partitions and rebuild and publish all five marts.

    The marts are recomputed from all curated data, so after the last
    arrival they equal a batch run over every file, late files included.
    A scheduled run (``available_now``) may split a backlog into several
    micro-batches; it appends all of them first and rebuilds the marts once
    when every file is processed. A long-running query rebuilds after each
    micro-batch.
    """
    curated_root = os.path.join(work_root, "curated")
    marts_root = os.path.join(work_root, "marts")
    curated_table = f"{database}.curated_events"
    catalog.create_namespace(spark, database, os.path.join(work_root, "_namespace"))

    marker = os.path.join(work_root, "_published_batch")

    def rebuild(batch_id: int) -> None:
        catalog.register_dataset(spark, curated_table, curated_root)
        ev = spark.table(curated_table).select(*CURATED_COLUMNS)
        refresh_all_marts(spark, ev, database, marts_root, version=f"batch-{batch_id}-{os.urandom(4).hex()}")
        spark.range(1).select(F.lit(batch_id).cast("long").alias("batch")) \
            .write.mode("overwrite").parquet(marker)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(curated_root, f"batch={batch_id}")
        batch.select(*CURATED_COLUMNS).write.mode("overwrite").partitionBy("event_date").parquet(folder)
        if not available_now:
            rebuild(batch_id)

    writer = (curated_stream(spark, web_root, app_root, streams_path).writeStream
              .foreachBatch(per_batch)
              .option("checkpointLocation", checkpoint))
    if not available_now:
        return (writer.trigger(processingTime=processing_time) if processing_time else writer).start()
    run_to_completion(writer.trigger(availableNow=True).start())
    # Rebuild when curated data holds a batch newer than the last published
    # one: new files in this run, or an earlier run that failed to publish.
    batches = [int(n.split("=", 1)[1]) for n in child_names(spark, curated_root)
               if n.startswith("batch=")]
    published = spark.read.parquet(marker).first()["batch"] if path_exists(spark, marker) else -1
    if batches and max(batches) > published:
        rebuild(max(batches))
    return None
