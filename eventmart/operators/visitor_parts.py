"""Reusable visitor building blocks and the profile composed from them.

Each block is one small job keyed by visitor: metrics, bounces, first
touch, most-frequent values. ``composed_visitor_profile`` joins them,
one row per visitor each, the way a warehouse statement would. Every
block is a partially aggregated ``groupBy``, so the composition is as
skew-safe as the fused profile in ``visitor_profile``. It costs one
event scan per block and one join per lookup, where the fused form scans
once. It gives the same rows, which the tests check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.aggregates import (
    date_bounds,
    distinct_count,
    distinct_count_where,
    exact_revenue_sum,
    sum_or_zero,
)
from eventmart.functions.columns import _col, is_page_view, null_last_key
from eventmart.operators.visitor_profile import (
    PREFERENCE_COLUMNS,
    VISITOR,
    bounced_sessions,
    in_declared_types,
    latest_event_date,
    profile_columns,
)


def page_views(ev: DataFrame) -> DataFrame:
    """Events named exactly ``page_view`` (case and spaces matter)."""
    return ev.filter(is_page_view())


def first_touch(ev: DataFrame, key: str, cols: list[str], order_by: list[str]) -> DataFrame:
    """Per ``key``, the ``cols`` of the one row that comes first by
    ``order_by`` (each ascending, NULL after every value). The columns come
    from that single row, never mixed from different rows."""
    fields = []
    for c in order_by:
        isnull, value = null_last_key(c)
        fields += [isnull.alias(f"_{c}_isnull"), value.alias(f"_{c}")]
    fields += [F.col(c).alias(c) for c in cols]
    best = F.min(F.struct(*fields))
    picked = [F.col(f"_first.{c}").alias(c) for c in cols]
    return ev.groupBy(key).agg(best.alias("_first")).select(key, *picked)


def _mode(ev: DataFrame, key: str, col: str, where: Column | None, name: str, nulls: bool) -> DataFrame:
    rows = ev if where is None else ev.filter(where)
    if not nulls:
        rows = rows.filter(F.col(col).isNotNull())
    counts = rows.groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.struct((-F.col("_n")).alias("neg_rows"), F.col(col).isNull().alias("isnull"),
                    F.col(col).alias("value"))
    return counts.groupBy(key).agg(F.min(rank)["value"].alias(name))


def most_frequent(ev: DataFrame, key: str, col: str, where: Column | None = None,
                  name: str | None = None) -> DataFrame:
    """Per ``key``, the most frequent value of ``col`` among rows meeting
    ``where``, NULL competing as a value; ties go to the smallest value,
    NULL last. Counts are taken per (key, value) first, so a key with many
    rows is pre-aggregated."""
    return _mode(ev, key, col, where, name or col, nulls=True)


def most_frequent_non_null_of(ev: DataFrame, key: str, col: str, where: Column | None = None,
                              name: str | None = None) -> DataFrame:
    """As ``most_frequent``, with NULL values dropped first; keys whose rows
    all hold NULL are absent."""
    return _mode(ev, key, col, where, name or col, nulls=False)


def visitor_metrics(ev: DataFrame) -> DataFrame:
    """Twelve additive and distinct measures per visitor."""
    pv = is_page_view()
    rev = F.col("purchase_revenue_usd")
    first, last = date_bounds("event_date")
    return ev.groupBy(VISITOR).agg(
        first.alias("first_seen_date"),
        last.alias("last_seen_date"),
        distinct_count("session_id").alias("total_sessions"),
        F.count(F.lit(1)).alias("total_events"),
        distinct_count("event_date").alias("active_days"),
        exact_revenue_sum().alias("revenue"),
        F.max(F.when(rev > 0, 1).otherwise(0)).alias("has_converted"),
        distinct_count_where("transaction_id", rev > 0).alias("total_transactions"),
        F.count_if(pv).alias("total_pageviews"),
        distinct_count_where("page_location", pv).alias("unique_pages_visited"),
        sum_or_zero("engagement_time_msec").alias("engagement_msec"),
        F.sum("ga_session_number").alias("session_number_sum"),
        F.count("ga_session_number").alias("session_number_rows"),
    )


def visitor_bounces(ev: DataFrame) -> DataFrame:
    """Bounced sessions per visitor, the NULL session id included."""
    return bounced_sessions(ev).groupBy(VISITOR).agg(F.count(F.lit(1)).alias("bounce_sessions"))


def attach_visitor_attributes(base: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join one-row-per-visitor lookups onto ``base``, matching the
    NULL visitor too. A missing bounce count becomes 0; other gaps stay NULL."""
    out = base
    for i, lookup in enumerate(lookups):
        other = f"_v{i}"
        renamed = lookup.withColumnRenamed(VISITOR, other)
        out = out.join(renamed, _col(VISITOR).eqNullSafe(F.col(other)), "left").drop(other)
    if "bounce_sessions" in out.columns:
        out = out.withColumn("bounce_sessions", F.coalesce(F.col("bounce_sessions"), F.lit(0)))
    return out


def visitor_recency(visitors: DataFrame, ev: DataFrame) -> DataFrame:
    """Attach the dataset's latest day (a one-row broadcast) for recency."""
    return visitors.crossJoin(F.broadcast(latest_event_date(ev)))


def composed_visitor_profile(ev: DataFrame) -> DataFrame:
    """The 32-column profile composed from metrics, bounces, first touch and
    the seven most-frequent values, joined per visitor."""
    touch = first_touch(ev, VISITOR, ["traffic_source", "traffic_medium", "traffic_campaign"],
                        ["event_date", "traffic_source", "traffic_medium", "traffic_campaign"])
    touch = touch.select(VISITOR, F.struct("traffic_source", "traffic_medium", "traffic_campaign")
                         .alias("acquisition"))
    modes = [most_frequent(ev, VISITOR, "page_title", is_page_view(), "most_visited_page_title")]
    modes += [most_frequent(ev, VISITOR, src, None, out) for out, src in PREFERENCE_COLUMNS[1:]]
    joined = attach_visitor_attributes(visitor_metrics(ev), visitor_bounces(ev), touch, *modes)
    return in_declared_types(profile_columns(visitor_recency(joined, ev)))
