"""Visitor activity over time: daily new and returning visitors, trailing
7- and 28-day actives, and weekly retention cohorts.

Everything starts from distinct (visitor, day) pairs, so a visitor costs at
most one row per active day however many events it sends. Windows are
partitioned by visitor over those pairs, which bounds every window group by
the number of days in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active_days(ev: DataFrame) -> DataFrame:
    """Distinct (visitor, event_date) pairs with both known."""
    return (ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("event_date").isNotNull())
            .select("user_pseudo_id", "event_date").distinct())


def daily_active_visitors(ev: DataFrame) -> DataFrame:
    """Per day: active visitors, those first seen that day, and the rest."""
    pairs = active_days(ev)
    first = Window.partitionBy("user_pseudo_id")
    marked = pairs.withColumn("is_new", F.col("event_date") == F.min("event_date").over(first))
    agg = marked.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_visitors"),
        F.count_if("is_new").alias("new_visitors"))
    return agg.select("event_date", "active_visitors", "new_visitors",
                      (F.col("active_visitors") - F.col("new_visitors")).alias("returning_visitors"))


def _coverage_marks(pairs: DataFrame, days: int, name: str) -> DataFrame:
    """(day, +1/-1) markers for the trailing ``days``-day window.

    A visitor active on day d counts on days d .. d+days-1. Its active days
    are taken in order; each adds only the days not already covered by the
    previous one: from max(d, previous + days) to d + days - 1. Summing the
    markers per day and accumulating them over days gives the number of
    distinct visitors active in the trailing window, without expanding any
    visitor into one row per covered day.
    """
    w = Window.partitionBy("user_pseudo_id").orderBy("event_date")
    prev = F.lag("event_date").over(w)
    start = F.when(prev.isNull(), F.col("event_date")).otherwise(
        F.greatest(F.col("event_date"), F.date_add(prev, days)))
    marks = pairs.select(start.alias("start"), F.date_add("event_date", days).alias("stop"))
    other = "mau" if name == "wau" else "wau"
    plus = marks.select(F.col("start").alias("day"), F.lit(1).alias(name), F.lit(0).alias(other))
    minus = marks.select(F.col("stop").alias("day"), F.lit(-1).alias(name), F.lit(0).alias(other))
    return plus.unionByName(minus)


def rolling_active_visitors(ev: DataFrame) -> DataFrame:
    """Per day present: distinct visitors that day (dau), in the trailing 7
    days (wau) and in the trailing 28 days (mau). Days without events still
    count inside later days' windows."""
    pairs = active_days(ev)
    dau = pairs.groupBy(F.col("event_date").alias("day")).agg(F.count(F.lit(1)).alias("dau"))
    zero_rows = dau.select("day", F.lit(0).alias("wau"), F.lit(0).alias("mau"))
    per_day = (_coverage_marks(pairs, 7, "wau").unionByName(_coverage_marks(pairs, 28, "mau"))
               .unionByName(zero_rows)
               .groupBy("day").agg(F.sum("wau").alias("wau"), F.sum("mau").alias("mau")))
    # One row per calendar day with a change or with activity: a series as
    # long as the data's span in days, accumulated in day order.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = per_day.select("day", F.sum("wau").over(running).alias("wau"),
                            F.sum("mau").over(running).alias("mau"))
    return (dau.join(series, "day")
            .select(F.col("day").alias("event_date"), "dau",
                    F.col("wau").cast("bigint").alias("wau"), F.col("mau").cast("bigint").alias("mau")))


def retention_cohorts(ev: DataFrame) -> DataFrame:
    """Weekly retention: visitors grouped by the Monday of their first active
    week, counted in each later week (by whole weeks since) they are active."""
    weeks = (active_days(ev).select("user_pseudo_id", F.trunc("event_date", "week").alias("week"))
             .distinct())
    first = Window.partitionBy("user_pseudo_id")
    tagged = weeks.withColumn("cohort_week", F.min("week").over(first))
    counts = tagged.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("visitors"))
    sizes = counts.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week", F.col("visitors").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "visitors", "cohort_size")
