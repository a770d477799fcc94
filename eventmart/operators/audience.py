"""Exact distinct visitors of any days, countries and devices, from bitmaps.

Distinct counts don't add up over days or countries, but sets do. Every visitor
gets a number, and the summary holds, for each day, country and device, the
numbers of its visitors as bitmaps of 32,768 bits. The union of bitmaps is the
set of visitors of any selection, so counts need the summary and no events.

Visitors are numbered in order of country and device, so that a group's
visitors share few bitmaps instead of being spread over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VISITOR = "user_pseudo_id"
SPLITS = ["geo_country", "device_category"]
AUDIENCES = {"all": [], "country": ["geo_country"], "device": ["device_category"], "country and device": SPLITS}


def number_visitors(seen: DataFrame) -> DataFrame:
    """A number for each visitor of ``seen``: (user_pseudo_id, number).

    Numbers are consecutive within each partition. They depend on how rows are
    dealt, so the result must be stored before it is used twice.
    """
    homes = seen.groupBy(VISITOR).agg(*[F.min(c).alias(c) for c in SPLITS])
    # The hash keeps a country with most of the visitors from filling one partition.
    order = [*SPLITS, F.xxhash64(VISITOR)]
    return homes.repartitionByRange(*order).sortWithinPartitions(*order).select(
        VISITOR, F.monotonically_increasing_id().alias("number"))


def store_summary(ev: DataFrame, folder: str) -> DataFrame:
    """Write the summary of ``ev`` to the new ``folder`` and read it back.

    One row for each event_date, geo_country, device_category and bitmap that
    has visitors. Rows without a visitor or a date don't count; a missing
    country or device is a value of its own.
    """
    spark = ev.sparkSession
    seen = ev.filter(F.col(VISITOR).isNotNull() & F.col("event_date").isNotNull()).select(VISITOR, "event_date", *SPLITS).distinct()
    seen.write.parquet(f"{folder}/seen")
    seen = spark.read.parquet(f"{folder}/seen")
    number_visitors(seen).write.parquet(f"{folder}/visitors")
    numbered = seen.join(spark.read.parquet(f"{folder}/visitors"), VISITOR)
    bitmaps = numbered.groupBy("event_date", *SPLITS, F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("visitors"))
    bitmaps.write.parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def count_visitors(summary: DataFrame, *by) -> DataFrame:
    """Distinct visitors of the rows of ``summary``, for each value of the columns ``by``.

    Filter the summary first to count the visitors of some days, countries or devices.
    """
    united = summary.groupBy(*by, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("visitors")).alias("visitors"))
    names = united.columns[:-2]
    return united.groupBy(*names).agg(F.coalesce(F.sum("visitors"), F.lit(0)).alias("visitors"))


def audience_counts(summary: DataFrame) -> DataFrame:
    """Distinct visitors per week from Monday, month and whole period: in all, by country, by device and by both.

    A column that an audience isn't split by is NULL. The whole period starts on its first day.
    """
    first_day = summary.agg(F.min("event_date").alias("first_day"))
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.cast("date").alias("period_start")) for name, start in (
        ("week", F.date_trunc("week", "event_date")), ("month", F.date_trunc("month", "event_date")), ("all", F.lit(None)))])
    audiences = F.array(*[F.struct(F.lit(name).alias("audience"), *[(F.col(c) if c in by else F.lit(None).cast("string")).alias(c) for c in SPLITS])
                          for name, by in AUDIENCES.items()])
    # Bitmaps are united per day range first and then across audiences, each step on fewer rows.
    rows = summary.select("bucket", "visitors", *SPLITS, F.inline(periods))
    rows = rows.groupBy("period", "period_start", *SPLITS, "bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))
    counts = count_visitors(rows.select("bucket", "visitors", "period", "period_start", F.inline(audiences)),
                            "period", "period_start", "audience", *SPLITS)
    return counts.crossJoin(F.broadcast(first_day)).select(
        "period", F.coalesce("period_start", "first_day").alias("period_start"), "audience", *SPLITS, "visitors")
