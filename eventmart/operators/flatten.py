"""Raw nested exports → the 33-column curated event layout.

Flattening is one narrow projection per export: nested fields are lifted,
parameters are picked out of the key/value array, the day is parsed and the
times are cut to whole seconds. There is no shuffle; the only join is to the
stream registry, which Spark broadcasts while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.columns import extract_param, micros_to_timestamp, parse_event_date
from eventmart.sources.schemas import CURATED_SCHEMA, VERSION_FIELDS, VIEW_COLUMNS

# Parameter that holds the session id when the stream registry names none.
DEFAULT_SESSION_KEY = "session_id"

_SESSION_KEY = "_session_param_key"

# Curated column ← nested source field, for the columns copied from a struct or
# the top level. A field that an export lacks yields NULL.
NESTED_FIELDS = {
    "event_name": "event_name",
    "event_value_in_usd": "event_value_in_usd",
    "is_active_user": "is_active_user",
    "user_id": "user_id",
    "user_pseudo_id": "user_pseudo_id",
    "user_ltv_revenue": "user_ltv.revenue",
    "user_ltv_currency": "user_ltv.currency",
    "device_category": "device.category",
    "device_os": "device.operating_system",
    "device_browser": "device.browser",
    "device_language": "device.language",
    "hostname": "device.web_info.hostname",
    "geo_country": "geo.country",
    "geo_region": "geo.region",
    "geo_city": "geo.city",
    "geo_continent": "geo.continent",
    "traffic_source": "traffic_source.source",
    "traffic_medium": "traffic_source.medium",
    "traffic_campaign": "traffic_source.name",
    "platform": "platform",
    "stream_id": "stream_id",
    "purchase_revenue_usd": "ecommerce.purchase_revenue_in_usd",
    "transaction_id": "ecommerce.transaction_id",
    "total_item_quantity": "ecommerce.total_item_quantity",
}

# Curated column ← (parameter key, value slot).
PARAM_FIELDS = {
    "page_title": ("page_title", "string_value"),
    "page_location": ("page_location", "string_value"),
    "page_referrer": ("page_referrer", "string_value"),
    "engagement_time_msec": ("engagement_time_msec", "int_value"),
    "ga_session_number": ("ga_session_number", "int_value"),
}


def _has_path(schema: T.StructType, path: str) -> bool:
    dt: T.DataType = schema
    for part in path.split("."):
        if not isinstance(dt, T.StructType) or part not in dt.fieldNames():
            return False
        dt = dt[part].dataType
    return True


def nested_field(df: DataFrame, path: str, dtype: T.DataType) -> Column:
    """``df[path]`` cast to ``dtype``, or a typed NULL when the schema lacks the path."""
    if _has_path(df.schema, path):
        return F.col(path).cast(dtype)
    return F.lit(None).cast(dtype)


def nested_columns(df: DataFrame, paths: dict[str, str]) -> dict[str, Column]:
    """Curated column name → expression reading the nested field ``paths[name]``.

    A path the schema lacks gives a NULL column, so exports with drifted
    schemas flatten to the same layout.
    """
    types = {f.name: f.dataType for f in CURATED_SCHEMA.fields}
    return {name: nested_field(df, path, types.get(name, T.StringType()))
            for name, path in paths.items()}


def flatten_structs(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Nested fields lifted to top-level columns named by ``paths``' keys."""
    return df.select(*[c.alias(n) for n, c in nested_columns(df, paths).items()])


def session_keys(streams: DataFrame) -> DataFrame:
    """One parameter name per stream: the key that holds that stream's session id."""
    return streams.groupBy("stream_id").agg(F.min("session_param_key").alias(_SESSION_KEY))


def flatten_events(raw: DataFrame, streams: DataFrame | None = None,
                   session_key: str | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
    """Flatten one nested export into the curated layout, one row per raw row.

    ``streams`` is the stream registry; it decides which parameter carries
    the session id for each ``stream_id`` (``session_id`` when the stream is
    not registered or no registry is given). ``session_key`` names that
    parameter for every row instead, for exports without a registry. ``extra``
    adds columns read from the raw row, by name.
    """
    types = {f.name: f.dataType for f in CURATED_SCHEMA.fields}
    if session_key is not None:
        key = F.lit(session_key)
    elif streams is not None:
        raw = raw.join(session_keys(streams), "stream_id", "left")
        key = F.coalesce(F.col(_SESSION_KEY), F.lit(DEFAULT_SESSION_KEY))
    else:
        key = F.lit(DEFAULT_SESSION_KEY)

    has_params = _has_path(raw.schema, "event_params")
    params = F.col("event_params") if has_params else None

    def param(key, slot: str, dtype: T.DataType) -> Column:
        if params is None:
            return F.lit(None).cast(dtype)
        return extract_param(params, key, slot).cast(dtype)

    exprs: dict[str, Column] = {
        "event_date": parse_event_date(nested_field(raw, "event_date", T.StringType())),
        "event_timestamp": micros_to_timestamp(nested_field(raw, "event_timestamp", T.LongType())),
        "user_first_touch_timestamp": micros_to_timestamp(
            nested_field(raw, "user_first_touch_timestamp", T.LongType())),
        "session_id": param(key, "int_value", T.LongType()),
    }
    for name, (param_key, slot) in PARAM_FIELDS.items():
        exprs[name] = param(param_key, slot, types[name])
    exprs.update(nested_columns(raw, NESTED_FIELDS))
    added = [c.alias(name) for name, c in (extra or {}).items()]
    return raw.select(*[exprs[f.name].alias(f.name) for f in CURATED_SCHEMA.fields], *added)


def curated_events(web: DataFrame, app: DataFrame, streams: DataFrame | None) -> DataFrame:
    """Both exports flattened and combined: the event table every mart reads."""
    return flatten_events(web, streams).unionByName(flatten_events(app, streams))


# Digests of rows with copies that are sent to every task. More of them would not fit beside its other data.
MOST_REPEATED = 2_000_000


def dedupe_raw_events(raw: DataFrame, work: str) -> DataFrame:
    """One copy of each distinct raw row, every field compared and NULL equal to NULL.

    A row whose digest no other row has is no copy and stays where it is. Only
    the others are shuffled and compared whole, so different rows that share a
    digest are both kept. Where very many rows have copies, all rows are
    compared. The digests that several rows share are kept in the fresh folder ``work``.
    """
    digested = raw.withColumn("_digest", F.xxhash64(*raw.columns))
    digested.groupBy("_digest").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_digest").write.parquet(work)
    repeated = raw.sparkSession.read.schema("_digest long").parquet(work)
    if repeated.count() > MOST_REPEATED:
        return raw.dropDuplicates()
    alone, copied = (digested.join(F.broadcast(repeated), "_digest", how).select(*raw.columns) for how in ("left_anti", "left_semi"))
    return alone.unionByName(copied.dropDuplicates())


# What makes uploads the same event; times are in microseconds.
EVENT_KEY = ["stream_id", "user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id"]


def latest_uploads(raw: DataFrame) -> DataFrame:
    """One row for each event of an export: the version uploaded last.

    Versions of an event agree in ``EVENT_KEY``, NULL equal to NULL, and differ
    in the offset between collection and upload. Of versions with the same
    offset, the one with the greatest purchase revenue stays, then the one with
    the latest valid date.
    """
    newest = Window.partitionBy(*EVENT_KEY).orderBy(
        F.desc_nulls_last("event_server_timestamp_offset"),
        nested_field(raw, NESTED_FIELDS["purchase_revenue_usd"], T.DoubleType()).desc_nulls_last(),
        parse_event_date("event_date").desc_nulls_last())
    return raw.withColumn("_upload", F.row_number().over(newest)).filter("_upload = 1").drop("_upload")


def event_versions(raw: DataFrame, streams: DataFrame | None) -> DataFrame:
    """Flattened events with the columns that tell an event and its uploads apart (``VERSION_COLUMNS``)."""
    return flatten_events(raw, streams, extra={name: F.col(field) for name, field in VERSION_FIELDS.items()})


def analytics_view(curated: DataFrame) -> DataFrame:
    """Curated events as the 24-column analytics relation the marts query.

    ``session_id`` becomes its decimal text and ``ga_session_number`` an int;
    every other value is unchanged. No row is filtered.
    """
    return curated.select(*[F.col(c).cast(t).alias(c) for c, t in VIEW_COLUMNS])
