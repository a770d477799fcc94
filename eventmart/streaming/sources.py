"""Export files read as streams of arriving Parquet files.

The file source lists ``*.parquet`` files under a root (subfolders
included), remembers the files it has processed in the query's checkpoint
and reads only new ones on each trigger. Streams need a declared schema;
the two exports have their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators.flatten import flatten_events
from eventmart.plans.runtime import use_disk_state
from eventmart.sources.exports import read_data_streams
from eventmart.sources.schemas import APP_EXPORT_SCHEMA, WEB_EXPORT_SCHEMA

# Files read per micro-batch by default, so a backlog of arrivals is worked off
# in bounded batches instead of one huge first batch.
MAX_FILES_PER_TRIGGER = 1000
# The file source skips files older than this, measured from the newest one. Files
# that are moved into place keep their old time, so none may ever count as too old.
NO_AGE_LIMIT = "100000d"


def export_stream(spark: SparkSession, root: str, schema,
                  max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the export rows in files landing under ``root``, however old a file is."""
    use_disk_state(spark)
    return (spark.readStream.schema(schema)
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .option("maxFilesPerTrigger", max_files)
            .option("maxFileAge", NO_AGE_LIMIT)
            .parquet(root))


def web_stream(spark: SparkSession, root: str) -> DataFrame:
    return export_stream(spark, root, WEB_EXPORT_SCHEMA)


def app_stream(spark: SparkSession, root: str) -> DataFrame:
    return export_stream(spark, root, APP_EXPORT_SCHEMA)


def curated_stream(spark: SparkSession, web_root: str, app_root: str, streams_path: str) -> DataFrame:
    """Both export streams flattened to curated rows. The stream registry is
    a static lookup joined to each micro-batch by broadcast."""
    streams = read_data_streams(spark, streams_path)
    return flatten_events(web_stream(spark, web_root), streams).unionByName(
        flatten_events(app_stream(spark, app_root), streams))
