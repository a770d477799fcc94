"""Reading export files, the stream registry and curated data.

Every reader takes a path argument. A *source folder* holds one Parquet
dataset per table, named ``<table>.parquet`` (a file or a folder of files):
``raw_web_events``, ``raw_app_events``, ``data_streams`` and, when an
earlier curated run exists, ``curated_prior``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmart.sources.schemas import (
    APP_EXPORT_SCHEMA,
    CURATED_SCHEMA,
    DATA_STREAMS_SCHEMA,
    WEB_EXPORT_SCHEMA,
)

WEB_EXPORTS = "raw_web_events"
WEB_UPDATES = "raw_web_updates"
APP_EXPORTS = "raw_app_events"
DATA_STREAMS = "data_streams"
CURATED_PRIOR = "curated_prior"


def table_path(source_dir: str, table: str) -> str:
    """Location of one table inside a source folder."""
    return os.path.join(source_dir, f"{table}.parquet")


def read_raw_events(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All ``*.parquet`` export files under ``root`` (subfolders included) as one nested table.

    With a declared ``schema`` a field missing from some files reads as NULL;
    without one the schema is inferred from the files.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def read_web_exports(spark: SparkSession, root: str) -> DataFrame:
    """The web stream's export files under ``root``, in the declared web layout."""
    return read_raw_events(spark, root, WEB_EXPORT_SCHEMA)


def read_app_exports(spark: SparkSession, root: str) -> DataFrame:
    """The app streams' export files under ``root``, in the declared app layout."""
    return read_raw_events(spark, root, APP_EXPORT_SCHEMA)


def read_data_streams(spark: SparkSession, path: str) -> DataFrame:
    """The registry of export streams."""
    return spark.read.schema(DATA_STREAMS_SCHEMA).parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Curated events, either a day-partitioned folder or a flat file.

    A partitioned folder is read with partition discovery (never with
    recursive lookup, which would drop the ``event_date`` partition column),
    so filters on ``event_date`` prune whole day folders.
    """
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields])


@dataclass(frozen=True)
class Exports:
    """The two nested exports and the stream registry, as DataFrames."""

    web: DataFrame
    app: DataFrame
    streams: DataFrame


def load_exports(spark: SparkSession, source_dir: str) -> Exports:
    """Web and app exports and the stream registry from a source folder."""
    return Exports(
        web=read_web_exports(spark, table_path(source_dir, WEB_EXPORTS)),
        app=read_app_exports(spark, table_path(source_dir, APP_EXPORTS)),
        streams=read_data_streams(spark, table_path(source_dir, DATA_STREAMS)),
    )
