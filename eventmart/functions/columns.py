"""Scalar column expressions shared by the flatten job and the marts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAGE_VIEW = "page_view"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_param(params: Column | str, key: Column | str, slot: str = "string_value") -> Column:
    """One typed slot of the first parameter entry whose key equals ``key``.

    NULL when the array is NULL or empty, when no entry has the key, or when
    the first matching entry leaves that slot empty (a later entry with the
    same key is not consulted). ``key`` may be a column, so the parameter
    name can differ per row, e.g. per export stream.

    The entry is located with ``array_position`` over the array of keys and
    fetched with ``get``; unlike a lambda ``filter`` these compile into
    whole-stage generated code.
    """
    arr = _col(params)
    key_col = F.lit(key) if isinstance(key, str) else key
    position = F.array_position(arr["key"], key_col)
    return F.get(arr, position - F.lit(1))["value"][slot]


def parse_event_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` string as a date; NULL unless it is exactly eight digits
    naming a real day (``20250230``, ``2025-03-31`` and ``00000000`` give NULL)."""
    s = _col(c)
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def micros_to_timestamp(c: Column | str) -> Column:
    """Epoch microseconds as a UTC instant, dropping the fraction of a second.

    Integer arithmetic only: the whole seconds are ``micros - micros % 10^6``
    divided exactly, so no double rounding can carry into the next second.
    """
    m = _col(c)
    whole = (m - m % F.lit(1_000_000)) / F.lit(1_000_000)
    return F.timestamp_seconds(whole.cast("long"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end``."""
    return F.datediff(_col(end), _col(start))


def msec_to_sec(c: Column | str) -> Column:
    """Milliseconds as fractional seconds."""
    return _col(c) / F.lit(1000.0)


def is_page_view(event_name: Column | str = "event_name") -> Column:
    """True for page-view events; the name is compared exactly and case-sensitively."""
    return _col(event_name) == F.lit(PAGE_VIEW)


def visitor_type(total_sessions: Column | str) -> Column:
    """'New' for exactly one session, 'Returning' otherwise (zero sessions included)."""
    n = _col(total_sessions)
    return F.when(n == 1, F.lit("New")).otherwise(F.lit("Returning"))


def revenue_flag(net_revenue: Column | str) -> Column:
    """1 when a summed revenue is positive, else 0."""
    return F.when(_col(net_revenue) > 0, F.lit(1)).otherwise(F.lit(0))


def to_fixed(c: Column | str, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` digits and store as decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def per_session(total: Column | str, sessions: Column | str, precision: int, scale: int) -> Column:
    """``total / sessions`` rounded to a declared decimal; NULL when there are no sessions."""
    n = _col(sessions)
    ratio = F.try_divide(_col(total), F.when(n != 0, n.cast("decimal(10,0)")))
    return to_fixed(ratio, precision, scale)


def null_last_key(c: Column | str) -> list[Column]:
    """Sort-key fields that order a value ascending with NULL after every value.

    Spark orders NULL first inside structs, so an ``isnull`` flag goes before
    the value when the pair is compared with ``min``/``max`` of a struct.
    """
    v = _col(c)
    return [v.isNull(), v]
