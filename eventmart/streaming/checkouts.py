"""A live list of checkouts that no purchase followed in time.

The exports are read as streams of arriving files, and files may arrive late and
in any order. Each micro-batch keeps its checkouts and purchases in a small log
and then looks again only at the checkouts that it may have changed: those it
brought, those whose time ran out since the batch before, and those of visitors
who purchased in it. What it finds goes to a log of changes, from which the
current list is read. A purchase that arrives late thus takes a checkout off the
list, however old it is; a watermark would have dropped it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.streaming.results import latest_by_key, run_to_completion, write_batch
from eventmart.streaming.sources import app_stream, web_stream

CHECKOUT, PURCHASE = "begin_checkout", "purchase"
# Time to purchase, in microseconds.
PATIENCE = 3_600_000_000
KEY = ["user_pseudo_id", "checkout_at"]
MOVES, CLOCK, CHANGES = "moves", "clock", "changes"


def with_purchases(checkouts: DataFrame, purchases: DataFrame) -> DataFrame:
    """``checkouts`` (user_pseudo_id, at, user_id) and whether a purchase (user_pseudo_id, at) ``followed`` in time.

    Both are dealt into spans as long as the time to purchase, so a visitor with
    very many of both is spread over many tasks.
    """
    spans = F.explode(F.array(F.floor(F.col("at") / PATIENCE), F.floor(F.col("at") / PATIENCE) - 1))
    bought = purchases.select(F.col("user_pseudo_id").alias("buyer"), F.col("at").alias("bought_at"), spans.alias("bought_span")).distinct()
    in_time = ((F.col("user_pseudo_id") == F.col("buyer")) & (F.floor(F.col("at") / PATIENCE) == F.col("bought_span"))
               & F.col("bought_at").between(F.col("at"), F.col("at") + PATIENCE))
    return (checkouts.join(bought, in_time, "left").groupBy("user_pseudo_id", "at")
            .agg(F.max("user_id").alias("user_id"), (F.count("buyer") > 0).alias("followed")))


def _changes(moves: DataFrame, batch_id: int, before: int | None, now: int) -> DataFrame:
    """Current state of the checkouts that this batch may have changed and whose time has run out."""
    checkouts = moves.filter((F.col("event_name") == CHECKOUT) & (F.col("at") <= now - PATIENCE))
    purchases = moves.filter(F.col("event_name") == PURCHASE)
    fresh = F.col("batch") == batch_id
    ran_out = F.lit(True) if before is None else F.col("at") > before - PATIENCE
    buyers = purchases.filter(fresh).select("user_pseudo_id").distinct()
    touched = checkouts.filter(fresh | ran_out).select("user_pseudo_id", "at").union(
        checkouts.join(buyers, "user_pseudo_id", "left_semi").select("user_pseudo_id", "at")).distinct()
    states = with_purchases(checkouts.join(touched, ["user_pseudo_id", "at"], "left_semi"), purchases)
    return states.select("user_pseudo_id", F.timestamp_micros("at").alias("checkout_at"), "user_id", (~F.col("followed")).alias("abandoned"))


def watch_checkouts(spark: SparkSession, web_root: str, app_root: str, folder: str, checkpoint: str,
                    available_now: bool = True, processing_time: str | None = None):
    """Keep the list of abandoned checkouts in ``folder`` up to date with arriving export files.

    With ``available_now`` every file present is processed and the query stops;
    otherwise it keeps running and is returned. A batch that is run again after
    a failure replaces what it wrote.
    """
    moves_log, clock_log, changes_log = (os.path.join(folder, name) for name in (MOVES, CLOCK, CHANGES))
    columns = ["user_pseudo_id", "user_id", "event_name", F.col("event_timestamp").alias("at")]
    rows = web_stream(spark, web_root).select(*columns).unionByName(app_stream(spark, app_root).select(*columns))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        useful = batch.filter(F.col("event_name").isin(CHECKOUT, PURCHASE) & F.col("user_pseudo_id").isNotNull() & F.col("at").isNotNull())
        write_batch(useful.distinct(), batch_id, moves_log)
        write_batch(batch.agg(F.max("at").alias("latest")), batch_id, clock_log)
        clock = session.read.parquet(clock_log).filter(F.col("batch") <= batch_id).agg(
            F.max(F.when(F.col("batch") < batch_id, F.col("latest"))).alias("before"), F.max("latest").alias("now")).first()
        if clock.now is not None:
            write_batch(_changes(session.read.parquet(moves_log), batch_id, clock.before, clock.now), batch_id, changes_log)

    writer = rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return (writer.trigger(processingTime=processing_time) if processing_time else writer).start()
    run_to_completion(writer.trigger(availableNow=True).start())
    return None


def abandoned_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """The current list: user_pseudo_id, checkout_at and the user_id known for it."""
    return latest_by_key(spark, os.path.join(folder, CHANGES), KEY).filter("abandoned").select(*KEY, "user_id")
