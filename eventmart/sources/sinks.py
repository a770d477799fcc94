"""Writing curated data: full replacement, per-day replacement and upserts.

Curated data is Parquet partitioned by ``event_date``, so date filters prune
whole folders and a day can be replaced without touching the others. Each
task writes the rows it has to one file per day, so writing moves no row
between tasks and a day much larger than the rest is written by many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.sources.exports import read_curated
from eventmart.sources.schemas import CURATED_COLUMNS, VERSION_COLUMNS

PARTITION = "event_date"


# Days that a task keeps open while it writes. Rows of further days are sorted by day first.
OPEN_DAYS = 64
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write_days(ev: DataFrame, path: str, mode: str, **options: str) -> None:
    """Write curated events, with ``VERSION_COLUMNS`` if they have them, to one folder per day."""
    conf = ev.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, max(int(before), OPEN_DAYS))
    try:
        (ev.select(*CURATED_COLUMNS, *[c for c in VERSION_COLUMNS if c in ev.columns]).write.mode(mode)
         .options(compression="snappy", **options).partitionBy(PARTITION).parquet(path))
    finally:
        conf.set(OPEN_FILES, before)


def write_curated(ev: DataFrame, path: str) -> None:
    """Replace the whole curated dataset at ``path``, one folder per day.

    Static overwrite is set explicitly: a day that the new data lacks must
    not survive (dynamic overwrite would keep it). NULL days land in the
    default partition and read back as NULL.
    """
    _write_days(ev, path, "overwrite", partitionOverwriteMode="static")


def replace_curated_days(ev: DataFrame, path: str) -> None:
    """Replace only the days ``ev`` holds (the NULL day included); every other
    day of the curated dataset stays as it is."""
    _write_days(ev, path, "overwrite", partitionOverwriteMode="dynamic")


# Columns that identify one event across its uploads, NULL equal to NULL.
EVENT_IDENTITY = ["stream_id", "user_pseudo_id", "event_micros", "event_name", "event_bundle"]
# What makes an upload of an event the valid one.
UPLOAD_ORDER = ["upload_offset", "purchase_revenue_usd", "event_date"]
# Name of the folder that holds the rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Curated events with ``VERSION_COLUMNS``. Data stored without them have whole seconds and neither bundle nor upload."""
    df = spark.read.parquet(path)
    absent = {"event_micros": F.unix_micros("event_timestamp")}
    return df.select(*CURATED_COLUMNS, *[
        (F.col(c) if c in df.columns else absent.get(c, F.lit(None))).cast("long").alias(c) for c in VERSION_COLUMNS])


def _same(one: DataFrame, other: DataFrame, columns: list[str]) -> list[Column]:
    return [one[c].eqNullSafe(other[c]) for c in columns]


def swap_days(spark: SparkSession, rows: DataFrame, days: DataFrame, path: str, staging: str) -> None:
    """Let ``rows`` be all that the curated data at ``path`` hold for the ``days`` (event_date).

    ``rows`` may be computed from the same data: they are written to the fresh
    folder ``staging`` before any day is replaced. Other days keep their files.
    """
    days = spark.createDataFrame(days.distinct().collect(), f"{PARTITION} date")
    if days.isEmpty():
        return
    _write_days(rows, staging, "errorifexists")
    # Without any row there is no file to tell the columns.
    written = spark.read.schema(rows.schema).parquet(staging).select(*rows.columns)
    replace_curated_days(written, path)
    # A day that lost its last row isn't among the written ones. There are no more of them than days.
    full = written.select(PARTITION).distinct()
    for day in days.join(full, _same(days, full, [PARTITION]), "left_anti").collect():
        written.drop(PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION}={day[PARTITION] or NO_DAY}")


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row for each event of ``versions`` (curated events with ``VERSION_COLUMNS``): the upload that counts."""
    newest = Window.partitionBy(*EVENT_IDENTITY).orderBy(*[F.desc_nulls_last(c) for c in UPLOAD_ORDER])
    return versions.withColumn("_place", F.row_number().over(newest)).filter("_place = 1").drop("_place")


def upsert_curated_events(spark: SparkSession, updates: DataFrame, path: str, staging: str) -> DataFrame:
    """Merge late and corrected events into the curated data at ``path``.

    ``updates`` are curated events with ``VERSION_COLUMNS``. Of all uploads of
    an event, stored or new, the one uploaded last stays; at the same offset the
    greatest revenue decides, then the latest date. An event that got another
    date leaves its old day, whichever that was: the identities of the updates
    are looked up in all days, reading only the columns that this takes.

    Only days that gain or lose a row are written anew, first to the fresh
    folder ``staging`` and from there over the old ones, so no day is replaced
    while it is read. Applying the same updates again changes nothing. Returns
    the rewritten days as stored.
    """
    columns = [*CURATED_COLUMNS, *VERSION_COLUMNS]
    latest_versions(updates.select(*columns)).write.parquet(f"{staging}/updates")
    updates = spark.read.parquet(f"{staging}/updates")
    stored = read_versions(spark, path)

    told = list(dict.fromkeys([*EVENT_IDENTITY, *UPLOAD_ORDER]))
    known = stored.join(updates, _same(stored, updates, EVENT_IDENTITY), "left_semi").select(*told, F.lit(0).alias("_new"))
    of_event = Window.partitionBy(*EVENT_IDENTITY).orderBy(*[F.desc_nulls_last(c) for c in UPLOAD_ORDER], "_new")
    valid = F.first("_new").over(of_event.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    decided = known.unionByName(updates.select(*told, F.lit(1).alias("_new"))).withColumn("_changed", valid)
    # In folders of their own, the few rows that leave are known to be few, and Spark needn't shuffle the events to find them.
    decided.write.partitionBy("_changed", "_new").parquet(f"{staging}/decided")
    decided = spark.read.schema(decided.schema).parquet(f"{staging}/decided")

    days = decided.filter("_changed = 1").select(PARTITION).distinct()
    affected = stored.join(days, _same(stored, days, [PARTITION]), "left_semi")
    replaced = decided.filter("_changed = 1 AND _new = 0").select(*EVENT_IDENTITY)
    outdated = decided.filter("_changed = 0 AND _new = 1").select(*EVENT_IDENTITY)
    merged = affected.join(replaced, _same(affected, replaced, EVENT_IDENTITY), "left_anti").unionByName(
        updates.join(outdated, _same(updates, outdated, EVENT_IDENTITY), "left_anti"))
    swap_days(spark, merged, days, path, f"{staging}/days")
    after = read_curated(spark, path)
    return after.join(days, _same(after, days, [PARTITION]), "left_semi")
