"""Reporting queries over curated events: traffic channels, places, commerce,
lifetime value, hourly load and the heaviest visitors.

All are ``groupBy`` aggregations with map-side partial aggregation; exact
distinct counts are left to Spark's two-step distinct aggregate, which
pre-aggregates on (key, value) so a hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.aggregates import exact_revenue_sum, sum_or_zero, transactions
from eventmart.functions.columns import is_page_view
from eventmart.operators.paths import landing_and_exit_pages, session_page_views

def _rev() -> F.Column:
    return F.col("purchase_revenue_usd")


CHANNEL = ["traffic_source", "traffic_medium", "traffic_campaign"]


def _sessions_both_known() -> F.Column:
    """Distinct (visitor, session id) pairs with both parts non-NULL."""
    return F.count_distinct(F.col("user_pseudo_id"), F.col("session_id"))


def channel_daily_summary(ev: DataFrame) -> DataFrame:
    """Per day and channel (source, medium, campaign): visitors, sessions,
    net revenue and positive-revenue transactions."""
    return ev.groupBy("event_date", *CHANNEL).agg(
        F.count_distinct("user_pseudo_id").alias("visitors"),
        _sessions_both_known().alias("sessions"),
        sum_or_zero(_rev()).cast("double").alias("revenue_usd"),
        transactions().alias("transactions"),
    )


def campaign_performance(ev: DataFrame) -> DataFrame:
    """Per source, medium and campaign: visitors, sessions, sessions whose
    revenue within the campaign is positive, and net revenue.

    Sessions are first summed per (campaign, visitor, session), so a session's
    conversion is judged on its own rows of that campaign.
    """
    per_session = ev.groupBy(*CHANNEL, "user_pseudo_id", "session_id").agg(
        sum_or_zero(_rev()).alias("revenue"), exact_revenue_sum().alias("net"))
    known = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    return per_session.groupBy(*CHANNEL).agg(
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_if(known).alias("sessions"),
        F.count_if(known & (F.col("net") > 0)).alias("converted_sessions"),
        F.sum("revenue").cast("double").alias("revenue_usd"),
    )


def geo_revenue(ev: DataFrame) -> DataFrame:
    """Per country, region and city: visitors, events, net revenue and transactions."""
    return ev.groupBy("geo_country", "geo_region", "geo_city").agg(
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count(F.lit(1)).alias("events"),
        sum_or_zero(_rev()).cast("double").alias("revenue_usd"),
        transactions().alias("transactions"),
    )


def daily_ecommerce_summary(ev: DataFrame) -> DataFrame:
    """Per day: purchases, refunds, gross, refunded and net revenue,
    positive-revenue transactions and items sold on them."""
    return ev.groupBy("event_date").agg(
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.count_if(F.col("event_name") == "refund").alias("refunds"),
        F.coalesce(F.sum(F.when(_rev() > 0, _rev())), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(-F.sum(F.when(_rev() < 0, _rev())), F.lit(0.0)).alias("refunded"),
        sum_or_zero(_rev()).cast("double").alias("net_revenue"),
        transactions().alias("transactions"),
        F.coalesce(F.sum(F.when(_rev() > 0, F.col("total_item_quantity"))), F.lit(0))
        .cast("bigint").alias("items"),
    )


def refunded_transactions(ev: DataFrame) -> DataFrame:
    """Transactions with at least one negative-revenue row: purchased,
    refunded and net amounts, whether the refund was full, and visitors."""
    agg = ev.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.coalesce(F.sum(F.when(_rev() > 0, _rev())), F.lit(0.0)).alias("purchased"),
        F.coalesce(-F.sum(F.when(_rev() < 0, _rev())), F.lit(0.0)).alias("refunded"),
        F.count_if(_rev() < 0).alias("_refund_rows"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
    )
    net = F.col("purchased") - F.col("refunded")
    return agg.filter(F.col("_refund_rows") > 0).select(
        "transaction_id", "purchased", "refunded", net.alias("net"),
        (F.abs(net) < 0.005).alias("fully_refunded"), "visitors")


def duplicate_transactions(ev: DataFrame) -> DataFrame:
    """Transactions recorded on two or more positive-revenue rows (such as
    re-delivered purchases), with their rows, visitors and summed revenue."""
    pos = ev.filter((_rev() > 0) & F.col("transaction_id").isNotNull())
    return (pos.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.sum(_rev()).alias("revenue"))
        .filter(F.col("rows") >= 2))


def converted_not_high_value(ev: DataFrame) -> DataFrame:
    """Visitors with a positive-revenue row whose net revenue is not positive
    (typically after refunds): gross and net revenue."""
    agg = ev.groupBy("user_pseudo_id").agg(
        F.coalesce(F.sum(F.when(_rev() > 0, _rev())), F.lit(0.0)).alias("gross"),
        sum_or_zero(_rev()).cast("double").alias("net"),
        exact_revenue_sum().alias("_exact_net"),
        F.count_if(_rev() > 0).alias("_positive_rows"),
    )
    return (agg.filter((F.col("_positive_rows") > 0) & ~(F.col("_exact_net") > 0))
            .select("user_pseudo_id", "gross", "net"))


def latest_lifetime_value(ev: DataFrame) -> DataFrame:
    """Per visitor, lifetime value and currency from the latest event carrying
    one; ties go to the larger value, then the smaller currency (NULL last)."""
    rows = ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("event_timestamp").isNotNull()
                     & F.col("user_ltv_revenue").isNotNull())
    # The smallest key is the latest time, then the largest value, then the
    # smallest currency with NULL after every currency.
    best = F.min(F.struct(
        (-F.unix_micros(F.col("event_timestamp"))).alias("t"),
        (-F.col("user_ltv_revenue")).alias("v"),
        F.col("user_ltv_currency").isNull().alias("cnull"),
        F.col("user_ltv_currency").alias("c"),
        F.col("event_timestamp").alias("ts"),
        F.col("user_ltv_revenue").alias("revenue"),
    ))
    return rows.groupBy("user_pseudo_id").agg(best.alias("b")).select(
        "user_pseudo_id", F.col("b.revenue").alias("ltv_revenue"),
        F.col("b.c").alias("ltv_currency"), F.col("b.ts").alias("as_of"))


def hourly_event_counts(ev: DataFrame) -> DataFrame:
    """Events and distinct visitors per UTC hour and event name.

    The hour is computed from epoch seconds, so it does not depend on the
    session time zone.
    """
    secs = F.unix_seconds(F.col("event_timestamp"))
    hour = F.timestamp_seconds(secs - secs % F.lit(3600))
    return (ev.filter(F.col("event_timestamp").isNotNull())
            .groupBy(hour.alias("hour"), "event_name").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("user_pseudo_id").alias("visitors")))


def top_pages_by_day(ev: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` most viewed page URLs (ties to the smaller URL).

    Views are counted per (day, URL) first; the ranking window then sees one
    row per URL of a day, and Spark limits each window group to ``k`` rows
    before the sort completes.
    """
    views = ev.filter(is_page_view() & F.col("event_date").isNotNull()
                      & F.col("page_location").isNotNull())
    counts = views.groupBy("event_date", "page_location").agg(F.count(F.lit(1)).alias("pageviews"))
    w = Window.partitionBy("event_date").orderBy(F.col("pageviews").desc(), F.col("page_location"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("event_date", "rank", "page_location", "pageviews"))


def heavy_visitors_top(ev: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitors with most events, with sessions, active days and
    their share of all events of known visitors."""
    known = ev.filter(F.col("user_pseudo_id").isNotNull())
    per = known.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("event_date").alias("active_days"))
    total = known.agg(F.count(F.lit(1)).alias("_total"))
    top = per.orderBy(F.col("events").desc(), F.col("user_pseudo_id")).limit(k)
    w = Window.orderBy(F.col("events").desc(), F.col("user_pseudo_id"))
    return (top.crossJoin(F.broadcast(total))
            .select(F.row_number().over(w).alias("rank"), "user_pseudo_id", "events",
                    "sessions", "active_days", (F.col("events") / F.col("_total")).alias("share")))


FUNNEL_STEPS = [("viewed_item", "view_item"), ("added_to_cart", "add_to_cart"),
                ("began_checkout", "begin_checkout")]


def checkout_funnel(ev: DataFrame) -> DataFrame:
    """Per session day: sessions (visitor and id known) that viewed an item,
    added to cart, began checkout and purchased (positive revenue), with
    the share of item-viewing sessions that purchased.

    Each session is first reduced to one row of step flags and its first
    day, then sessions are counted per day: two partially aggregated steps.
    """
    known = ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    flags = [F.max(F.when(F.col("event_name") == name, 1).otherwise(0)).alias(out)
             for out, name in FUNNEL_STEPS]
    sessions = known.groupBy("user_pseudo_id", "session_id").agg(
        F.min("event_date").alias("session_date"), *flags,
        F.max(F.when(_rev() > 0, 1).otherwise(0)).alias("purchased"))
    steps = [out for out, _ in FUNNEL_STEPS] + ["purchased"]
    per_day = sessions.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.sum(s).cast("bigint").alias(s) for s in steps],
        F.count_if((F.col("viewed_item") == 1) & (F.col("purchased") == 1)).alias("_viewed_and_bought"))
    return per_day.select(
        "session_date", "sessions", *steps,
        F.when(F.col("viewed_item") > 0, F.col("_viewed_and_bought") / F.col("viewed_item"))
        .alias("view_to_purchase_rate"))


# Host of a URL: the text between "scheme://" and the first "/", "?", "#" or ":".
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)"


def referrer_traffic(ev: DataFrame) -> DataFrame:
    """Per day and referring host (lower case; NULL when the referrer is
    absent or not an absolute URL): page views, visitors and sessions."""
    host = F.lower(F.nullif(F.regexp_extract(F.col("page_referrer"), URL_HOST_PATTERN, 1), F.lit("")))
    views = ev.filter(is_page_view())
    return views.groupBy("event_date", host.alias("referrer_host")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_distinct(F.col("user_pseudo_id"), F.col("session_id")).alias("sessions"))


def page_exit_rates(ev: DataFrame) -> DataFrame:
    """Per page URL: page views in sessions, sessions entering on it,
    sessions leaving from it, and the exit rate (exits per page view).

    Uses the page views of ``landing_and_exit_pages`` (known session, time
    and URL); entrances and exits come from its per-session first and last
    views, so both sides are per-page aggregates joined on the URL.
    """
    views = (session_page_views(ev, visitor_known=False).groupBy("page_location")
             .agg(F.count(F.lit(1)).alias("pageviews")))
    sessions = landing_and_exit_pages(ev)
    entrances = sessions.groupBy(F.col("landing_page").alias("page_location")).agg(
        F.count(F.lit(1)).alias("entrances"))
    exits = sessions.groupBy(F.col("exit_page").alias("page_location")).agg(
        F.count(F.lit(1)).alias("exits"))
    joined = (views.join(entrances, "page_location", "left").join(exits, "page_location", "left")
              .na.fill(0, ["entrances", "exits"]))
    return joined.select("page_location", "pageviews", "entrances", "exits",
                         (F.col("exits") / F.col("pageviews")).alias("exit_rate"))
