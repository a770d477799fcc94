"""The batch pipeline: raw exports → curated data → published marts.

Steps are ordinary DataFrame jobs over paths and catalog names given as
arguments:

* ``flatten_raw_to_curated`` reads every export file recursively with a
  declared schema, flattens it and replaces the curated dataset;
* ``register_datasets`` exposes raw and curated folders as catalog tables;
* ``create_marts`` materializes the five marts as managed tables;
* ``refresh_all_marts`` rebuilds the five marts into a new version folder,
  validates the profile and only then publishes all five together.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.aggregates import exact_revenue_sum
from eventmart.operators import checks, inventory, marts, visitor_profile
from eventmart.operators.erased import read_erased, without_erased
from eventmart.operators.flatten import curated_events, event_versions, flatten_events
from eventmart.sources import catalog
from eventmart.sources.exports import (
    read_app_exports,
    read_curated,
    read_data_streams,
    read_web_exports,
)
from eventmart.sources.schemas import APP_EXPORT_SCHEMA, WEB_EXPORT_SCHEMA
from eventmart.sources.sinks import latest_versions, upsert_curated_events, write_curated

MART_NAMES = ["dim_users", "dim_sessions", "fact_daily_events", "fact_page_performance",
              "dim_visitor_profile"]


# Each mart from stored curated events.
MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_users": marts.dim_users,
    "dim_sessions": marts.dim_sessions,
    "fact_daily_events": marts.fact_daily_events,
    "fact_page_performance": marts.fact_page_performance,
    "dim_visitor_profile": lambda ev: visitor_profile.in_declared_types(visitor_profile.wide_profile_of_stored(ev)),
}

PROFILE_CHECKED = "_profile_checked"
PROFILE_REJECTS = "dim_visitor_profile_rejects"


def flatten_raw_to_curated(spark: SparkSession, web_root: str, app_root: str,
                           streams_path: str, curated_path: str, erased_path: str | None = None) -> DataFrame:
    """The flatten job: all export files under both roots, flattened and
    written as the new curated dataset (one folder per day, replacing every
    earlier day). Events of the persons listed at ``erased_path`` stay out.
    Returns the curated dataset read back."""
    ev = curated_events(read_web_exports(spark, web_root), read_app_exports(spark, app_root),
                        read_data_streams(spark, streams_path))
    if erased_path is not None:
        ev = without_erased(ev, read_erased(spark, erased_path))
    write_curated(ev, curated_path)
    return read_curated(spark, curated_path)


def quarantine_and_curate(spark: SparkSession, web_root: str, app_root: str, streams_path: str,
                          quarantine_path: str, curated_path: str) -> DataFrame:
    """Validate raw rows before curation: rows with an unusable date or no
    visitor id go to ``quarantine_path`` with their reasons, and only the
    passing rows are flattened into ``curated_path``. Returns the
    quarantined rows read back."""
    web = read_web_exports(spark, web_root)
    app = read_app_exports(spark, app_root)
    inventory.quarantine_invalid_events(web, app).write.mode("overwrite").parquet(quarantine_path)
    write_curated(curated_events(inventory.valid_raw_rows(web), inventory.valid_raw_rows(app),
                                 read_data_streams(spark, streams_path)), curated_path)
    return spark.read.parquet(quarantine_path)


def register_datasets(spark: SparkSession, database: str, curated_path: str,
                      web_root: str | None = None, app_root: str | None = None,
                      location: str | None = None) -> None:
    """Register the curated folder as ``<database>.curated_events`` with all
    its day partitions, and the export roots as ``raw_web_events`` and
    ``raw_app_events``. Running it again picks up day partitions added since.
    ``location`` places a new namespace (default: the session's warehouse)."""
    catalog.create_namespace(spark, database, location)
    catalog.register_dataset(spark, f"{database}.curated_events", curated_path)
    if web_root:
        catalog.register_dataset(spark, f"{database}.raw_web_events", web_root,
                                 WEB_EXPORT_SCHEMA, recursive=True)
    if app_root:
        catalog.register_dataset(spark, f"{database}.raw_app_events", app_root,
                                 APP_EXPORT_SCHEMA, recursive=True)


def partition_counts(spark: SparkSession, table: str) -> DataFrame:
    """Rows per ``event_date`` partition as the catalog table returns them."""
    return spark.table(table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def mart_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per published mart: its name and row count."""
    parts = [spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("mart"), "rows") for name in MART_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def create_marts(spark: SparkSession, ev: DataFrame, database: str,
                 location: str | None = None) -> DataFrame:
    """First load: create the namespace if absent and save each mart as a
    managed table (the profile with its declared types). Returns row counts."""
    catalog.create_namespace(spark, database, location)
    for name, build in MART_BUILDERS.items():
        catalog.save_table(build(ev), f"{database}.{name}")
    return mart_row_counts(spark, database)


def store_profile(spark: SparkSession, ev: DataFrame, database: str, root: str, location: str | None = None) -> DataFrame:
    """Build the profile and publish it alone: the rows that fit the declared
    layout as ``dim_visitor_profile``, the others whole as
    ``dim_visitor_profile_rejects``. Returns one row for each broken limit of a
    rejected row."""
    version = uuid.uuid4().hex
    folders = stage_profile(spark, visitor_profile.wide_visitor_profile(ev), root, version)
    catalog.create_namespace(spark, database, location or os.path.join(root, "_namespace"))
    catalog.publish_tables(spark, database, folders)
    checked = spark.read.parquet(catalog.version_folder(root, version, PROFILE_CHECKED))
    return checked.select("user_pseudo_id", F.explode("_broken").alias("column_name"))


def stage_profile(spark: SparkSession, profile: DataFrame, root: str, version: str) -> dict[str, str]:
    """Write a profile with room for any value in two parts: the rows that fit the declared layout,
    stored with their declared types, and the rejected rows, kept whole.

    The profile is computed once: it is staged with a per-row list of broken
    columns, and both parts are read from that staging copy.

    The stored part passes through ``conform_to_schema`` as well, so a row
    breaking a limit can never be stored: it would fail the refresh.
    """
    checked_path = catalog.version_folder(root, version, PROFILE_CHECKED)
    profile.withColumn("_broken", checks.layout_violations(profile)) \
        .write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    stored_path = catalog.version_folder(root, version, "dim_visitor_profile")
    rejects_path = catalog.version_folder(root, version, PROFILE_REJECTS)
    checks.conform_to_schema(checked.filter(F.size("_broken") == 0).drop("_broken")) \
        .write.mode("errorifexists").parquet(stored_path)
    checked.filter(F.size("_broken") > 0).drop("_broken") \
        .write.mode("errorifexists").parquet(rejects_path)
    return {"dim_visitor_profile": stored_path, PROFILE_REJECTS: rejects_path}


def refresh_all_marts(spark: SparkSession, ev: DataFrame, database: str, root: str,
                      version: str | None = None, location: str | None = None) -> DataFrame:
    """Rebuild the five marts from curated events and publish them together.

    All five are written to ``root/version=<version>/<mart>`` first, in
    order. The profile is validated against its declared layout: rows that
    do not fit (such as the NULL visitor, whose key cannot be stored) are
    kept whole in ``dim_visitor_profile_rejects``, and only fitting rows are stored. Publication happens only after every
    build succeeded, so a failure at any step leaves the previously
    published marts readable and unchanged. Returns row counts of the
    published marts.
    """
    version = version or uuid.uuid4().hex
    folders = {}
    for name in MART_NAMES[:-1]:
        folder = catalog.version_folder(root, version, name)
        MART_BUILDERS[name](ev).write.mode("errorifexists").parquet(folder)
        folders[name] = folder
    folders.update(stage_profile(spark, visitor_profile.wide_profile_of_stored(ev), root, version))
    catalog.create_namespace(spark, database, location or os.path.join(root, "_namespace"))
    catalog.publish_tables(spark, database, folders)
    return mart_row_counts(spark, database)


def run_into_targets(spark: SparkSession, raw: DataFrame, streams: DataFrame, curated_path: str,
                     database: str, marts_root: str) -> DataFrame:
    """From one export to its marts, all in targets of the caller's choice: the
    curated folder, its table and the marts of ``database``. Returns rows per
    dataset as read back. A second run replaces the first one's results."""
    write_curated(flatten_events(raw, streams), curated_path)
    register_datasets(spark, database, curated_path, location=os.path.join(marts_root, "_namespace"))
    curated = read_curated(spark, curated_path)
    marts_rows = refresh_all_marts(spark, curated, database, marts_root)
    curated_rows = curated.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("curated").alias("dataset"), "rows")
    return curated_rows.unionByName(marts_rows.withColumnRenamed("mart", "dataset"))


def restate_marts(spark: SparkSession, web: DataFrame, app: DataFrame, updates: DataFrame, streams: DataFrame,
                  curated_path: str, database: str, marts_root: str) -> DataFrame:
    """Curate the exports into ``curated_path``, then apply late and corrected web events as ``apply_updates`` does."""
    latest = [latest_versions(event_versions(export, streams)) for export in (web, app)]
    write_curated(latest[0].unionByName(latest[1]), curated_path)
    return apply_updates(spark, event_versions(updates, streams), curated_path, database, marts_root)


def apply_updates(spark: SparkSession, updates: DataFrame, curated_path: str, database: str, marts_root: str) -> DataFrame:
    """Upsert ``updates`` into existing curated data and publish the marts built from the result.

    Of each event the version uploaded last counts. Days without a change keep
    their files. Returns, per day, events and revenue before and after.
    """
    work = os.path.join(marts_root, f"_updates-{uuid.uuid4().hex}")

    def totals(side: str) -> DataFrame:
        """Events and revenue per day as they are now, kept in a folder of their own."""
        ev = read_curated(spark, curated_path)
        ev.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"), exact_revenue_sum().alias("revenue")) \
            .write.parquet(f"{work}/{side}")
        return spark.read.parquet(f"{work}/{side}").select("event_date", *[
            F.when(F.lit(side == s), F.col(c)).alias(f"{c}_{s}") for c in ("events", "revenue") for s in ("before", "after")])

    before = totals("before")
    upsert_curated_events(spark, updates, curated_path, f"{work}/staging")
    refresh_all_marts(spark, read_curated(spark, curated_path), database, marts_root)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return before.unionByName(totals("after")).groupBy("event_date").agg(
        *[total(f"events_{s}").alias(f"events_{s}") for s in ("before", "after")],
        *[total(f"revenue_{s}").cast("double").alias(f"revenue_{s}") for s in ("before", "after")])
