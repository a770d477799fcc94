"""Table checks on the marts and the profile.

Each check takes tables of any size and returns the offending rows, so an
empty result means the check passed. Rules are written so that a NULL
operand counts as a broken rule rather than silently passing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.aggregates import sum_or_zero
from eventmart.sources.schemas import PROFILE_LAYOUT

VISITOR = "user_pseudo_id"


def _broken(rule_holds: Column) -> Column:
    """True unless the rule is known to hold (NULL counts as broken)."""
    return ~F.coalesce(rule_holds, F.lit(False))


def _report(profile: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per (visitor, broken rule)."""
    flags = F.array(*[F.when(_broken(holds), F.lit(name)) for name, holds in rules.items()])
    return profile.select(VISITOR, F.explode(F.filter(flags, lambda r: r.isNotNull())).alias("rule"))


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row (NULL keys compare equal), with
    their row counts; empty when the table has one row per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def unique_key_report(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """One row for a table: its rows and the number of key values held by
    more than one row (NULL keys compare equal)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
    ).select(F.lit(name).alias("mart"), "rows", "duplicate_keys")


def check_mart_unique_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Row count and duplicated keys of each mart at its grain."""
    reports = [unique_key_report(name, df, keys) for name, (df, keys) in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def check_visitor_type(profile: DataFrame) -> DataFrame:
    """Visitor type is never NULL; 'New' means one session, 'Returning' more."""
    t = F.col("visitor_type")
    n = F.col("total_sessions")
    holds = (t.isNotNull()
             & F.when(t == "New", n == 1).when(t == "Returning", n > 1).otherwise(F.lit(True)))
    return _report(profile, {"visitor_type": holds})


def check_profile_flags(profile: DataFrame) -> DataFrame:
    """High value exactly when stored revenue is positive; conversion is 0 or 1."""
    hv = F.col("is_high_value")
    rev = F.col("total_revenue_usd")
    return _report(profile, {
        "is_high_value": (hv == 1) == (rev > 0),
        "has_converted": F.col("has_converted").isin(0, 1),
    })


def check_journey_dates(profile: DataFrame) -> DataFrame:
    """First date not after last; day gaps not negative; at least one active day."""
    return _report(profile, {
        "date_order": F.col("first_seen_date") <= F.col("last_seen_date"),
        "day_gaps": (F.col("days_since_first_visit") >= 0) & (F.col("days_since_last_visit") >= 0),
        "active_days": F.col("active_days") >= 1,
    })


def check_derived_metrics(profile: DataFrame) -> DataFrame:
    """Sessions positive; bounces not above sessions; per-session ratios match
    their stored inputs (revenue within a cent, pages to 2 and bounces to 4 decimals)."""
    n = F.col("total_sessions")
    n_dec = F.when(n != 0, n.cast("decimal(10,0)"))
    ratio = lambda total, scale: F.round(F.try_divide(total, n_dec), scale)
    return _report(profile, {
        "sessions": n > 0,
        "bounces": F.col("bounce_sessions") <= n,
        "revenue_ratio": F.abs(F.col("avg_revenue_per_session")
                               - F.try_divide(F.col("total_revenue_usd"), n_dec)) <= 0.01,
        "pages_ratio": F.col("avg_pages_per_session") == ratio(F.col("total_pageviews"), 2),
        "bounce_ratio": F.col("bounce_rate") == ratio(F.col("bounce_sessions"), 4),
    })


def check_acquisition(profile: DataFrame, ev: DataFrame) -> DataFrame:
    """The acquisition triple must belong to an event on the visitor's first day."""
    touches = ev.select(VISITOR, "event_date", "traffic_source", "traffic_medium",
                        "traffic_campaign").distinct()
    p = profile.alias("p")
    t = touches.alias("t")
    cond = (F.col(f"p.{VISITOR}").eqNullSafe(F.col(f"t.{VISITOR}"))
            & F.col("p.first_seen_date").eqNullSafe(F.col("t.event_date"))
            & F.col("p.acquisition_source").eqNullSafe(F.col("t.traffic_source"))
            & F.col("p.acquisition_medium").eqNullSafe(F.col("t.traffic_medium"))
            & F.col("p.acquisition_campaign").eqNullSafe(F.col("t.traffic_campaign")))
    return (p.join(t, cond, "left_anti")
            .select(F.col(VISITOR), F.lit("acquisition").alias("rule")))


def layout_violations(profile: DataFrame) -> Column:
    """Per profile row, the names of the columns breaking the declared layout:
    a NULL or over-long key, strings over their character limit (characters,
    not bytes), and numbers that do not fit their type."""
    broken = []
    for col, dtype, width in PROFILE_LAYOUT:
        c = F.col(col)
        if col == VISITOR:
            bad = c.isNull() | (F.char_length(c) > width)
        elif width is not None:
            bad = F.char_length(c) > width
        elif dtype.startswith(("decimal", "int", "smallint")):
            bad = c.isNotNull() & c.cast("string").try_cast(dtype).isNull()
        else:
            continue
        broken.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(col)))
    return F.filter(F.array(*broken), lambda x: x.isNotNull())


def conform_violations(profile: DataFrame) -> DataFrame:
    """One row per (profile row, column) breaking the declared layout; an
    empty result means the profile can be stored as it is."""
    return profile.select(VISITOR, F.explode(layout_violations(profile)).alias("column_name"))


def conform_to_schema(df: DataFrame, layout=PROFILE_LAYOUT, key: str = VISITOR) -> DataFrame:
    """A table in its declared column order and types, failing with a clear
    error when any row breaks a limit: a NULL or over-long ``key``, or a
    string longer than its width. ``layout`` lists (column, type, width);
    the default is the visitor profile's.

    Casting to a bounded string type checks nothing in Spark and Parquet
    ignores NOT NULL, so each limit is enforced with ``raise_error``.
    """
    out = []
    for col, dtype, width in layout:
        c = F.col(col)
        if col == key:
            c = F.when(c.isNull() | (F.char_length(c) > width),
                       F.raise_error(F.lit(f"profile column {col} is NULL or longer than {width}"))
                       ).otherwise(c)
        elif width is not None:
            c = F.when(F.char_length(c) > width,
                       F.raise_error(F.concat(F.lit(f"profile column {col} longer than {width} "
                                                    "characters for key "),
                                              F.coalesce(F.col(key).cast("string"), F.lit("NULL"))))
                       ).otherwise(c)
        out.append(c.cast(dtype).alias(col))
    return df.select(*out)


def reconcile_mart_totals(ev: DataFrame, users: DataFrame, sessions: DataFrame,
                          daily: DataFrame, profile: DataFrame) -> DataFrame:
    """Revenue and event totals of the events and of each mart; every value of
    a measure must agree."""
    revenue, events = "revenue", "events"
    totals = [
        ("events", ev, {revenue: sum_or_zero("purchase_revenue_usd"), events: F.count(F.lit(1))}),
        ("dim_users", users, {revenue: F.sum("total_revenue_usd")}),
        ("dim_sessions", sessions, {revenue: F.sum("session_revenue_usd"), events: F.sum("total_events")}),
        ("fact_daily_events", daily, {revenue: F.sum("revenue_usd"), events: F.sum("total_events")}),
        ("dim_visitor_profile", profile, {events: F.sum("total_events")}),
    ]
    parts = []
    for source, df, measures in totals:
        one_row = df.agg(*[total.cast("double").alias(m) for m, total in measures.items()])
        parts.append(one_row.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.lit(source).alias("source"), F.col(m).alias("value"))
            for m in measures]))))
    return reduce(DataFrame.unionByName, parts)
