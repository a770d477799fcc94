"""Reports that follow each visitor through time.

A visitor's events are first reduced to one row per second, so the windows over
a visitor hold at most the seconds of the period, however many events one
automated visitor sends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.aggregates import event_count

VISITOR = "user_pseudo_id"
# Visitors who pause longer than this, in seconds, start a new series of events.
PAUSE = 1800
NO_VALUE = ["(not set)", "(data deleted)"]
DAY = 86_400


def _second() -> Column:
    return F.unix_seconds("event_timestamp").alias("second")


def _known(ev: DataFrame) -> DataFrame:
    return ev.filter(F.col(VISITOR).isNotNull() & F.col("event_timestamp").isNotNull())


def restore_session_ids(ev: DataFrame) -> DataFrame:
    """Sessions after events without a session id got one: visitor, id, first and last time, events and restored events.

    Within a series of events without a pause, an event takes the id of the
    nearest second with one, at its own second or before, else after it; of
    several ids in that second the smallest. A series without any id gets its
    first second as the id.
    """
    counts = _known(ev).groupBy(VISITOR, _second(), "session_id").agg(event_count().alias("events"))
    seconds = counts.groupBy(VISITOR, "second").agg(
        F.min("session_id").alias("known"), F.max(F.when(F.col("session_id").isNull(), F.col("events"))).alias("missing"))
    in_order = Window.partitionBy(VISITOR).orderBy("second")
    paused = (F.col("second") - F.lag("second").over(in_order) > PAUSE).cast("int")
    series = (seconds.withColumn("_paused", F.coalesce(paused, F.lit(0)))
              .withColumn("_series", F.sum("_paused").over(in_order)))
    of_series = Window.partitionBy(VISITOR, "_series")
    up_to = of_series.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    # Read backwards, so that each row adds to what later rows found.
    down_to = of_series.orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, 0)
    found = F.coalesce(F.last("known", ignorenulls=True).over(up_to), F.last("known", ignorenulls=True).over(down_to),
                       F.min("second").over(up_to))
    restored = series.withColumn("session_id", found).filter("missing IS NOT NULL").select(
        VISITOR, "session_id", "second", F.col("missing").alias("events"), F.col("missing").alias("restored"))
    kept = counts.filter("session_id IS NOT NULL").select(VISITOR, "session_id", "second", "events", F.lit(0).cast("long").alias("restored"))
    return kept.unionByName(restored).groupBy(VISITOR, "session_id").agg(
        F.timestamp_seconds(F.min("second")).alias("started_at"), F.timestamp_seconds(F.max("second")).alias("ended_at"),
        F.sum("events").alias("events"), F.sum("restored").alias("restored_events"))


def _by_second(ev: DataFrame, attributes: list[str]) -> DataFrame:
    """Visitor, attribute, second, the smallest value that tells something, and events."""
    values = {a: F.min(F.when(~F.col(a).isin(NO_VALUE), F.col(a))).alias(a) for a in attributes}
    seconds = _known(ev).groupBy(VISITOR, _second()).agg(event_count().alias("events"), *values.values())
    return seconds.select(VISITOR, "second", "events", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])))


def attribute_history(ev: DataFrame, attributes: list[str]) -> DataFrame:
    """Periods in which an attribute of a visitor had one value: user_pseudo_id, attribute, valid_from, valid_to, value, events.

    A period begins with the visitor's first value and wherever a value differs
    from the one before; the last one has no end. ``events`` counts all of the
    visitor's events in the period.
    """
    in_order = Window.partitionBy(VISITOR, "attribute").orderBy("second")
    before = F.last("value", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    changes = F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("_before"))
    numbered = (_by_second(ev, attributes).withColumn("_before", before).withColumn("_begins", changes)
                .withColumn("_period", F.sum(F.col("_begins").cast("int")).over(in_order)))
    # A period has one value. As a part of the key it lets Spark aggregate without sorting all seconds once more.
    periods = numbered.filter("_period > 0").groupBy(VISITOR, "attribute", "_period", F.coalesce("value", "_before").alias("value")).agg(
        F.min("second").alias("second"), F.sum("events").alias("events"))
    return periods.select(
        VISITOR, "attribute", F.timestamp_seconds("second").alias("valid_from"),
        F.timestamp_seconds(F.lead("second").over(in_order)).alias("valid_to"), "value", "events")


def with_valid_values(ev: DataFrame, history: DataFrame, attributes: list[str]) -> DataFrame:
    """``ev`` with a column ``valid_<attribute>`` for each attribute: the value of ``history`` at the event's time.

    NULL before the first value, and for events without a visitor or time.
    Values are looked up for the distinct seconds of each visitor, then joined
    to the events; Spark splits the partitions of very active visitors.
    """
    looked_up = _known(ev).select(VISITOR, "event_timestamp").distinct()
    for attribute in attributes:
        starts = history.filter(F.col("attribute") == attribute).select(VISITOR, F.col("valid_from").alias("event_timestamp"), "value")
        marks = looked_up.withColumn("value", F.lit(None).cast("string")).withColumn("_asked", F.lit(True)).unionByName(
            starts.withColumn("_asked", F.lit(False)))
        latest = Window.partitionBy(VISITOR).orderBy("event_timestamp", "_asked").rowsBetween(Window.unboundedPreceding, 0)
        found = (marks.withColumn(f"valid_{attribute}", F.last("value", ignorenulls=True).over(latest)).filter("_asked")
                 .drop("value", "_asked"))
        ev = ev.join(found, [VISITOR, "event_timestamp"], "left").select(*ev.columns, f"valid_{attribute}")
    return ev


def peak_concurrent_visitors(ev: DataFrame) -> DataFrame:
    """Per UTC date the most visitors present in one second, and the first such second.

    A visitor is present from the first to the last event of each session, and
    counts once where its sessions overlap. A date has one row for each second
    in which someone comes or goes, so no running total covers more than a day.
    """
    sessions = _known(ev).filter(F.col("session_id").isNotNull()).groupBy(VISITOR, "session_id").agg(
        F.min(F.unix_seconds("event_timestamp")).alias("start"), F.max(F.unix_seconds("event_timestamp")).alias("end"))
    starts = sessions.groupBy(VISITOR, "start").agg(F.max("end").alias("end"))
    in_order = Window.partitionBy(VISITOR).orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = starts.withColumn("_new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn(
        "_stay", F.sum("_new").over(in_order))
    stays = apart.groupBy(VISITOR, "_stay").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    days = stays.select("start", "end", F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor(F.col("end") / DAY))).alias("day"))
    moves = F.array(F.struct(F.greatest("start", F.col("day") * DAY).alias("second"), F.lit(1).alias("change")),
                    F.struct((F.least("end", F.col("day") * DAY + DAY - 1) + 1).alias("second"), F.lit(-1).alias("change")))
    changes = days.select("day", F.inline(moves)).groupBy("day", "second").agg(F.sum("change").alias("change"))
    present = changes.withColumn("present", F.sum("change").over(Window.partitionBy("day").orderBy("second")))
    peak = present.groupBy("day").agg(F.max(F.struct("present", (-F.col("second")).alias("earlier"))).alias("peak"))
    return peak.select(F.date_from_unix_date(F.col("day").cast("int")).alias("utc_date"), F.col("peak.present").alias("peak_visitors"),
                       F.timestamp_seconds(-F.col("peak.earlier")).alias("peak_at"))


def return_curve(ev: DataFrame, acquisition_key: Column) -> DataFrame:
    """Share of new visitors still away after each number of days, per acquisition medium (Kaplan-Meier estimate).

    A visitor returns on the second day with events. Who hasn't returned counts
    as long as the data follow the visitor. ``acquisition_key`` orders events by
    how early they acquired the visitor and holds ``traffic_medium``.
    """
    days = ev.filter(F.col(VISITOR).isNotNull() & F.col("event_date").isNotNull()).groupBy(VISITOR, "event_date").agg(
        F.min(acquisition_key).alias("acquired"))
    days = days.withColumn("first", F.min("event_date").over(Window.partitionBy(VISITOR)))
    visitors = days.groupBy(VISITOR, "first").agg(
        F.min("acquired")["traffic_medium"].alias("medium"), F.min(F.when(F.col("event_date") > F.col("first"), F.col("event_date"))).alias("second"))
    end = days.agg(F.max("event_date").alias("end"))
    waits = visitors.crossJoin(F.broadcast(end)).groupBy("medium", F.datediff(F.coalesce("second", "end"), "first").alias("days")).agg(
        F.count("second").alias("returned"), event_count().alias("visitors"))
    longest_first = Window.partitionBy("medium").orderBy(F.desc("days"))
    curve = waits.withColumn("at_risk", F.sum("visitors").over(longest_first)).filter("returned > 0")
    away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("medium").orderBy("days"))
    return curve.select("medium", "days", "at_risk", "returned", away.alias("still_away"))
