"""Results stay exact when one visitor and one session hold a third of all rows."""

from collections import Counter

from pyspark.sql import functions as F

from eventmart.operators import paths
from eventmart.operators.visitor_profile import dim_visitor_profile
from eventmart.sources.schemas import CURATED_SCHEMA

HOT_ROWS = 60_000
OTHER_VISITORS = 30_000


def _skewed_events(spark):
    """A made-up session of HOT_ROWS page views cycling over 7 pages, plus
    OTHER_VISITORS visitors with 4 page views each over 3 pages."""
    hot = spark.range(HOT_ROWS).select(
        F.lit("hot").alias("user_pseudo_id"), F.lit(1).cast("bigint").alias("session_id"),
        F.timestamp_seconds(F.col("id")).alias("event_timestamp"),
        F.concat(F.lit("/p"), (F.col("id") % 7).cast("string")).alias("page_location"))
    rest = spark.range(OTHER_VISITORS * 4).select(
        F.concat(F.lit("v"), (F.col("id") / 4).cast("long").cast("string")).alias("user_pseudo_id"),
        F.lit(2).cast("bigint").alias("session_id"),
        F.timestamp_seconds(F.col("id") % 4).alias("event_timestamp"),
        F.concat(F.lit("/q"), (F.col("id") % 4 % 3).cast("string")).alias("page_location"))
    views = hot.unionByName(rest).select(
        "*", F.lit("page_view").alias("event_name"), F.to_date(F.lit("2025-03-01")).alias("event_date"))
    return views.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in views.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in CURATED_SCHEMA.fields])


def _expected_transitions():
    c = Counter()
    for i in range(HOT_ROWS - 1):
        c[(f"/p{i % 7}", f"/p{(i + 1) % 7}")] += 1
    per_visitor = [f"/q{i % 3}" for i in range(4)]
    for a, b in zip(per_visitor, per_visitor[1:]):
        c[(a, b)] += OTHER_VISITORS
    return c


def test_transitions_exact_with_one_huge_session(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    try:
        got = {(r.from_page, r.to_page): r.transitions
               for r in paths.page_transitions(_skewed_events(spark)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == dict(_expected_transitions())


def test_hot_session_is_split_across_range_partitions(spark):
    views = _skewed_events(spark).select(
        F.col("user_pseudo_id").alias("v"), F.col("session_id").alias("s"),
        F.unix_micros("event_timestamp").alias("t"), F.col("page_location").alias("p"))
    parts = (views.repartitionByRange(16, "v", "s", "t", "p")
             .filter(F.col("v") == "hot").select(F.spark_partition_id().alias("part")).distinct().count())
    assert parts > 1
