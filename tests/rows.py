"""Building small curated-event and raw-export tables for tests."""

from __future__ import annotations

import datetime as dt

from eventmart.sources.schemas import APP_EXPORT_SCHEMA, CURATED_SCHEMA, WEB_EXPORT_SCHEMA


def curated(spark, rows: list[dict]):
    """A curated-events DataFrame; columns a row leaves out are NULL."""
    names = [f.name for f in CURATED_SCHEMA.fields]
    data = []
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, CURATED_SCHEMA)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def raw_web(spark, rows: list[dict]):
    """A web export DataFrame in the declared nested layout."""
    names = [f.name for f in WEB_EXPORT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], WEB_EXPORT_SCHEMA)


def raw_app(spark, rows: list[dict]):
    names = [f.name for f in APP_EXPORT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], APP_EXPORT_SCHEMA)


def param(key, string_value=None, int_value=None, double_value=None):
    return {"key": key, "value": {"string_value": string_value, "int_value": int_value,
                                  "float_value": None, "double_value": double_value}}
