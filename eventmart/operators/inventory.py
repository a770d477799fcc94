"""Data-quality and inventory reports over the raw exports and curated events:
NULL rates, export streams, parameter keys, schema drift, days that overlap
earlier curated data, customers seen in both web and app, and validation of
raw rows before curation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.columns import parse_event_date
from eventmart.sources.schemas import leaf_paths


def column_null_rates(ev: DataFrame) -> DataFrame:
    """One row per column: rows where it is NULL, and all rows.

    A single aggregation pass computes every column's NULL count; the wide
    result row is then turned into one row per column with ``stack``.
    """
    cols = ev.columns
    counts = ev.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (column_name, null_rows)", "_rows") \
        .select("column_name", F.col("null_rows").cast("bigint"), F.col("_rows").alias("rows"))


def stream_activity(ev: DataFrame, streams: DataFrame) -> DataFrame:
    """Per export stream: registry name, rows, first and last event time, and
    rows stamped after the stream was retired (0 if never retired or unregistered)."""
    registry = streams.groupBy("stream_id").agg(
        F.min("stream_name").alias("stream_name"), F.min("retired_at").alias("retired_at"))
    tagged = ev.select("stream_id", "event_timestamp").join(registry, "stream_id", "left")
    late = F.col("retired_at").isNotNull() & (F.col("event_timestamp") > F.col("retired_at"))
    return tagged.groupBy("stream_id").agg(
        F.first("stream_name", ignorenulls=True).alias("stream_name"),
        F.count(F.lit(1)).alias("rows"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count_if(late).alias("after_retirement"))


def day_counts(ev: DataFrame, name: str) -> DataFrame:
    """Rows per non-NULL event_date."""
    return (ev.filter(F.col("event_date").isNotNull())
            .groupBy("event_date").agg(F.count(F.lit(1)).alias(name)))


def overlap_days_report(prior: DataFrame, ev: DataFrame) -> DataFrame:
    """Days present in both earlier curated data and new events, with the row
    count of each side, to expose late arrivals and stale days."""
    return day_counts(prior, "prior_rows").join(day_counts(ev, "new_rows"), "event_date")


def cross_stream_visitors(web: DataFrame, app: DataFrame) -> DataFrame:
    """Signed-in customers seen in both exports: distinct browsers in the web
    export, distinct app instances in the app export, and all their rows."""
    def per_user(raw: DataFrame, name: str) -> DataFrame:
        return (raw.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
            F.count_distinct("user_pseudo_id").alias(name),
            F.count(F.lit(1)).alias(f"{name}_rows")))
    both = per_user(web, "web_visitors").join(per_user(app, "app_instances"), "user_id")
    return both.select("user_id", "web_visitors", "app_instances",
                       (F.col("web_visitors_rows") + F.col("app_instances_rows")).alias("events"))


def event_param_key_inventory(raw: DataFrame, source: str) -> DataFrame:
    """Per (event name, parameter key) of one export: rows holding the key,
    entries with it, and how many entries fill each value slot.

    Entries are exploded with their position; an entry counts toward
    ``events`` when it is the first entry of its key in its row, so each
    row counts once per key without a per-row shuffle. Everything is a
    partially aggregated ``groupBy(event_name, key)``.
    """
    entries = raw.select("event_name", F.col("event_params.key").alias("_keys"),
                         F.posexplode("event_params").alias("_pos", "p"))
    first_of_key = F.array_position(F.col("_keys"), F.col("p.key")) == F.col("_pos") + 1
    return entries.groupBy("event_name", F.col("p.key").alias("param_key")).agg(
        F.count_if(first_of_key).alias("events"),
        F.count(F.lit(1)).alias("entries"),
        F.count("p.value.string_value").alias("string_values"),
        F.count("p.value.int_value").alias("int_values"),
        F.count("p.value.double_value").alias("double_values"),
    ).select(F.lit(source).alias("source"), "event_name", "param_key", "events", "entries",
             "string_values", "int_values", "double_values")


def raw_schema_drift(spark: SparkSession, web: DataFrame, app: DataFrame) -> DataFrame:
    """Every leaf field path of either export schema with its type in each
    (NULL where a schema lacks the path)."""
    web_types = dict(leaf_paths(web.schema))
    app_types = dict(leaf_paths(app.schema))
    paths = sorted(set(web_types) | set(app_types))
    rows = [(p, web_types.get(p), app_types.get(p)) for p in paths]
    return spark.createDataFrame(rows, "field_path string, web_type string, app_type string")


def _invalid_reasons(raw: DataFrame, source: str) -> DataFrame:
    bad_date = parse_event_date(F.col("event_date")).isNull()
    missing_visitor = F.col("user_pseudo_id").isNull()
    reasons = F.array(F.when(bad_date, F.lit("bad_event_date")),
                      F.when(missing_visitor, F.lit("missing_visitor")))
    return (raw.select(F.lit(source).alias("source"), "event_timestamp", "event_date",
                       "user_pseudo_id", F.explode(reasons).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def quarantine_invalid_events(web: DataFrame, app: DataFrame) -> DataFrame:
    """Raw rows that cannot be curated, one row per failed rule: a date that
    is not a real ``yyyyMMdd`` day, or no visitor id."""
    return _invalid_reasons(web, "raw_web_events").unionByName(_invalid_reasons(app, "raw_app_events"))


def valid_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that pass validation and go on to curation."""
    return raw.filter(parse_event_date(F.col("event_date")).isNotNull()
                      & F.col("user_pseudo_id").isNotNull())
