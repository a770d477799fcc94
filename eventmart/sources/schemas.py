"""Declared layouts of the export files, the curated layer, the analytics
view and the stored visitor profile.

Export files are read with an explicit schema rather than an inferred one:
streams require it, and a field a stream does not send then reads as NULL
instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_PARAM_VALUE = _struct(("string_value", S), ("int_value", L), ("float_value", D), ("double_value", D))
_PARAMS = T.ArrayType(_struct(("key", S), ("value", _PARAM_VALUE)))

_HEAD = [
    ("event_date", S), ("event_timestamp", L), ("event_name", S), ("event_params", _PARAMS),
    ("event_value_in_usd", D), ("event_bundle_sequence_id", L),
    ("event_server_timestamp_offset", L), ("user_id", S), ("user_pseudo_id", S),
    ("user_first_touch_timestamp", L), ("user_ltv", _struct(("revenue", D), ("currency", S))),
]
_TAIL = [
    ("geo", _struct(("continent", S), ("country", S), ("region", S), ("city", S))),
    ("traffic_source", _struct(("name", S), ("medium", S), ("source", S))),
    ("stream_id", S), ("platform", S),
    ("ecommerce", _struct(("total_item_quantity", L), ("purchase_revenue_in_usd", D),
                          ("transaction_id", S))),
    ("is_active_user", B),
]

# Web stream export: device carries browser and host name.
WEB_EXPORT_SCHEMA = _struct(
    *_HEAD,
    ("device", _struct(("category", S), ("operating_system", S), ("browser", S), ("language", S),
                       ("web_info", _struct(("hostname", S))))),
    *_TAIL,
)

# Mobile app streams export: device carries brand and model, plus app_info.
APP_EXPORT_SCHEMA = _struct(
    *_HEAD,
    ("device", _struct(("category", S), ("mobile_brand_name", S), ("mobile_model_name", S),
                       ("operating_system", S), ("operating_system_version", S), ("language", S),
                       ("is_limited_ad_tracking", S))),
    ("app_info", _struct(("id", S), ("version", S), ("install_source", S))),
    *_TAIL,
)

DATA_STREAMS_SCHEMA = _struct(
    ("stream_id", S), ("stream_name", S), ("platform", S), ("site_or_app", S),
    ("session_param_key", S), ("time_zone", S), ("created_at", T.TimestampType()),
    ("retired_at", T.TimestampType()),
)

# Simple SQL type names used by the declared layouts below.
_SIMPLE_TYPES = {
    "string": S, "bigint": L, "int": T.IntegerType(), "smallint": T.ShortType(), "double": D,
    "boolean": B, "date": T.DateType(), "timestamp": T.TimestampType(),
}


def type_of(name: str) -> T.DataType:
    """A Spark type from its simple name, ``decimal(p,s)`` included."""
    if name.startswith("decimal("):
        precision, scale = name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


# The 33 curated columns, in their stored order.
CURATED_LAYOUT = [
    ("event_date", "date"), ("event_timestamp", "timestamp"), ("event_name", "string"),
    ("event_value_in_usd", "double"), ("is_active_user", "boolean"), ("user_id", "string"),
    ("user_pseudo_id", "string"), ("user_first_touch_timestamp", "timestamp"),
    ("user_ltv_revenue", "double"), ("user_ltv_currency", "string"), ("page_title", "string"),
    ("page_location", "string"), ("page_referrer", "string"), ("session_id", "bigint"),
    ("engagement_time_msec", "bigint"), ("ga_session_number", "bigint"),
    ("device_category", "string"), ("device_os", "string"), ("device_browser", "string"),
    ("device_language", "string"), ("hostname", "string"), ("geo_country", "string"),
    ("geo_region", "string"), ("geo_city", "string"), ("geo_continent", "string"),
    ("traffic_source", "string"), ("traffic_medium", "string"), ("traffic_campaign", "string"),
    ("platform", "string"), ("stream_id", "string"), ("purchase_revenue_usd", "double"),
    ("transaction_id", "string"), ("total_item_quantity", "bigint"),
]
CURATED_SCHEMA = _struct(*[(c, type_of(t)) for c, t in CURATED_LAYOUT])
CURATED_COLUMNS = [c for c, _ in CURATED_LAYOUT]

# Kept beside the curated columns where events are to be corrected later: what tells
# two events of one second apart, and which upload of an event is the latest.
VERSION_FIELDS = {"event_micros": "event_timestamp", "event_bundle": "event_bundle_sequence_id",
                  "upload_offset": "event_server_timestamp_offset"}
VERSION_COLUMNS = list(VERSION_FIELDS)

# The analytics view: 24 columns of curated data; session_id as text and
# ga_session_number as int, the types the marts are defined over.
VIEW_COLUMNS = [
    ("event_date", "date"),
    ("event_name", "string"),
    ("user_pseudo_id", "string"),
    ("user_id", "string"),
    ("session_id", "string"),
    ("page_title", "string"),
    ("page_location", "string"),
    ("page_referrer", "string"),
    ("device_category", "string"),
    ("device_os", "string"),
    ("device_browser", "string"),
    ("geo_country", "string"),
    ("geo_region", "string"),
    ("geo_city", "string"),
    ("traffic_source", "string"),
    ("traffic_medium", "string"),
    ("traffic_campaign", "string"),
    ("platform", "string"),
    ("engagement_time_msec", "bigint"),
    ("ga_session_number", "int"),
    ("purchase_revenue_usd", "double"),
    ("transaction_id", "string"),
    ("total_item_quantity", "bigint"),
    ("is_active_user", "boolean"),
]

# Declared layout of the stored visitor profile: (column, type, max characters).
# String widths are the character limits of the profile table; None means the
# column is not a bounded string.
PROFILE_LAYOUT = [
    ("user_pseudo_id", "string", 64),
    ("first_seen_date", "date", None),
    ("last_seen_date", "date", None),
    ("total_sessions", "int", None),
    ("total_events", "int", None),
    ("days_since_first_visit", "int", None),
    ("days_since_last_visit", "int", None),
    ("active_days", "int", None),
    ("visitor_type", "string", 10),
    ("has_converted", "smallint", None),
    ("is_high_value", "smallint", None),
    ("total_revenue_usd", "decimal(12,2)", None),
    ("total_transactions", "int", None),
    ("avg_revenue_per_session", "decimal(10,2)", None),
    ("total_pageviews", "int", None),
    ("unique_pages_visited", "int", None),
    ("most_visited_page_title", "string", 512),
    ("avg_pages_per_session", "decimal(10,2)", None),
    ("bounce_sessions", "int", None),
    ("bounce_rate", "decimal(8,4)", None),
    ("total_engagement_sec", "decimal(14,2)", None),
    ("avg_engagement_sec_per_session", "decimal(10,2)", None),
    ("avg_session_number", "decimal(8,2)", None),
    ("preferred_device", "string", 32),
    ("preferred_platform", "string", 32),
    ("acquisition_source", "string", 256),
    ("acquisition_medium", "string", 256),
    ("acquisition_campaign", "string", 256),
    ("country", "string", 128),
    ("city", "string", 128),
    ("browser", "string", 128),
    ("operating_system", "string", 128),
]

PROFILE_SCHEMA = _struct(*[(c, type_of(t)) for c, t, _ in PROFILE_LAYOUT])


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """Every leaf field of a schema as (dotted path, simple type name).

    Elements of an array add ``[]`` after the array's name, so a parameter's
    integer slot is ``event_params[].value.int_value``.
    """
    out: list[tuple[str, str]] = []

    def walk(dt: T.DataType, path: str) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk(f.dataType, f"{path}.{f.name}" if path else f.name)
        elif isinstance(dt, T.ArrayType):
            walk(dt.elementType, f"{path}[]")
        elif isinstance(dt, T.MapType):
            walk(dt.keyType, f"{path}.key")
            walk(dt.valueType, f"{path}.value")
        else:
            out.append((path, dt.simpleString()))

    walk(schema, prefix)
    return out
