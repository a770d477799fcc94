"""Result tables maintained by streaming queries.

A streaming aggregate in update mode emits, per micro-batch, the keys whose
value changed. They are written as a log: each batch overwrites its own
``batch=<id>`` folder, so replaying a batch after a failure rewrites the
same rows instead of adding them twice. The current table is, per key, the
row of the latest batch that touched it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one micro-batch of changed rows; idempotent per batch id."""
    batch.write.mode("overwrite").parquet(os.path.join(root, f"{BATCH}={batch_id}"))


def latest_by_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The current rows of a logged result table: the latest version of each key.

    Keys compare NULL-equal. This is a partially aggregated ``groupBy`` over
    the log, so a key updated in many batches costs one row per task.
    """
    log = spark.read.parquet(root)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return log.groupBy(*keys).agg(latest.alias("_row")).select(*keys, "_row.*")


def run_to_completion(query) -> None:
    """Block until an ``availableNow`` query has processed every file, then
    surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
