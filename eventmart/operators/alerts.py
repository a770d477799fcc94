"""Days on which a stream's events stopped, dropped or surged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.visitor_profile import latest_event_date

SERIES = ["stream_id", "event_name"]
WEEKS = [7, 14, 21, 28]


def tracking_alerts(ev: DataFrame, least_expected: float = 10.0, factor: float = 2.0) -> DataFrame:
    """Days whose count of an event is under a ``factor``-th of what its stream
    usually sends ('low') or over ``factor`` times that ('high').

    Usual is the median count of the same weekday in the four weeks before, if
    at least ``least_expected``; a series is judged from its fifth week on. Each
    day's count is carried forward to the four days it is compared with, which
    also creates the days on which nothing arrived.
    """
    daily = (ev.filter(F.col("event_date").isNotNull())
             .groupBy(*SERIES, "event_date").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("first_date", F.min("event_date").over(Window.partitionBy(*SERIES))))
    carried = daily.withColumn("later", F.explode(F.array(*[F.lit(d) for d in [0, *WEEKS]])))
    count_of = lambda d: F.sum(F.when(F.col("later") == d, F.col("rows")).otherwise(0))
    days = (carried.groupBy(*SERIES, "first_date", F.date_add("event_date", F.col("later")).alias("event_date"))
            .agg(count_of(0).alias("events"), F.array_sort(F.array(*[count_of(d) for d in WEEKS])).alias("before")))
    expected = (F.col("before")[1] + F.col("before")[2]) / F.lit(2.0)
    change = (F.when(F.col("events") * factor < F.col("expected"), "low")
              .when(F.col("events") > F.col("expected") * factor, "high"))
    return (days.crossJoin(F.broadcast(latest_event_date(ev)))
            .filter((F.datediff("event_date", "first_date") >= WEEKS[-1])
                    & (F.col("event_date") <= F.col("latest_event_date")))
            .withColumn("expected", expected).withColumn("change", change)
            .filter((F.col("expected") >= least_expected) & F.col("change").isNotNull())
            .select("event_date", *SERIES, "events", "expected", "change"))
