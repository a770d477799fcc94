"""Revenue credited to the channels of the sessions that led to a purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import null_last_key
from eventmart.operators.reports import CHANNEL

VISITOR = "user_pseudo_id"
LOOKBACK_DAYS = 30


def _earliest() -> Column:
    """Time and channel of the earliest row; ties go to the smallest channel, NULL last."""
    fields = [F.col("event_timestamp").alias("at")]
    for c in CHANNEL:
        isnull, value = null_last_key(c)
        fields += [isnull.alias(f"{c}_isnull"), value.alias(c)]
    return F.min(F.struct(*fields))


def channel_attribution(ev: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per channel, purchase revenue credited to the first touch, to the last
    touch and evenly to all touches; each column adds up to all revenue.

    A purchase is a visitor's transaction with positive revenue, counted once
    however often it was delivered. Its touches are the visitor's sessions that
    began within ``lookback_days`` before it; without any, the purchase row
    itself. Touches are counted per purchase and channel before they are
    ranked, so a purchase with many sessions still gives few rows.
    """
    known = ev.filter(F.col(VISITOR).isNotNull())
    purchases = (known.filter((F.col("purchase_revenue_usd") > 0) & F.col("transaction_id").isNotNull())
                 .groupBy(VISITOR, "transaction_id")
                 .agg(_earliest().alias("purchase"), F.max("purchase_revenue_usd").alias("revenue")))
    sessions = (known.filter(F.col("session_id").isNotNull())
                .groupBy(F.col(VISITOR).alias("_visitor"), "session_id").agg(_earliest().alias("start")))
    age = F.col("purchase.at").cast("long") - F.col("start.at").cast("long")
    touches = purchases.join(sessions, (F.col(VISITOR) == F.col("_visitor"))
                             & age.between(0, lookback_days * 86400), "left")
    touch = F.coalesce("start", "purchase")
    moment = F.struct(touch["at"].alias("at"), F.col("session_id"))
    per_channel = touches.groupBy(VISITOR, "transaction_id", *[touch[c].alias(c) for c in CHANNEL]).agg(
        F.first("revenue").alias("revenue"), F.count(F.lit(1)).alias("touches"),
        F.min(moment).alias("first"), F.max(moment).alias("last"))
    purchase = Window.partitionBy(VISITOR, "transaction_id")
    credited = per_channel.select(
        *CHANNEL,
        F.when(F.col("first") == F.min("first").over(purchase), F.col("revenue")).otherwise(0.0).alias("first_touch"),
        F.when(F.col("last") == F.max("last").over(purchase), F.col("revenue")).otherwise(0.0).alias("last_touch"),
        (F.col("revenue") * F.col("touches") / F.sum("touches").over(purchase)).alias("linear"))
    return credited.groupBy(*CHANNEL).agg(*[F.sum(c).alias(f"{c}_usd") for c in ("first_touch", "last_touch", "linear")])
