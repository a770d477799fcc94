"""Honour erasure requests in curated data and marts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.erased import ids_to_erase, read_erased, without_erased
from eventmart.plans.pipeline import refresh_all_marts
from eventmart.sources.exports import read_curated
from eventmart.sources.sinks import read_versions, swap_days


def erase_persons(spark: SparkSession, requests: DataFrame, curated_path: str, erased_path: str, database: str,
                  marts_root: str) -> DataFrame:
    """Remove every event of the persons who ask for it by their ``user_id``, and rebuild the marts.

    Their ids are first added to the list at ``erased_path``, which later runs
    of the flatten job take to keep the same events out. A run that fails can
    be repeated: it erases everybody on the list. Days without erased rows keep
    their files. Returns event_date, events_before and events_after.
    """
    work = os.path.join(marts_root, f"_erasure-{uuid.uuid4().hex}")
    ev = read_versions(spark, curated_path)
    known = read_erased(spark, erased_path)
    ids_to_erase(ev, requests).join(known, ["kind", "id"], "left_anti").write.parquet(f"{work}/ids")
    spark.read.parquet(f"{work}/ids").write.mode("append").parquet(erased_path)

    kept = without_erased(ev, read_erased(spark, erased_path))
    count = lambda rows, name: rows.groupBy("event_date").agg(F.count(F.lit(1)).alias(name))
    counts = count(ev, "events_before").unionByName(count(kept, "events_after"), allowMissingColumns=True)
    counts.groupBy("event_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("events_before", "events_after")]) \
        .write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")

    days = counts.filter("events_after < events_before").select("event_date")
    swap_days(spark, kept.join(days, kept["event_date"].eqNullSafe(days["event_date"]), "left_semi"), days, curated_path, f"{work}/days")
    refresh_all_marts(spark, read_curated(spark, curated_path), database, marts_root)
    return counts
