"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["raw_web_events", "raw_app_events", "data_streams", "curated_prior"]


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/Mexico_City'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, str(v)))
    return out


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_rows(left, right, rel=1e-9, abs_tol=1e-9):
    """Assert two row lists are equal as multisets, floats within tolerance."""
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_sort_key)
    b = sorted(right, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"widths differ at row {i}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(
                    float(u), float(v), rel_tol=rel, abs_tol=abs_tol), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {j}: {x} vs {y}"
