"""What page views lead to: revenue expected after each page, and the paths that many sessions share.

A session's events are first reduced to one row for each second and page, so
re-delivered rows and automated visitors don't make a session's window long.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.aggregates import event_count, exact_revenue_sum
from eventmart.functions.columns import is_page_view

SESSION = ["user_pseudo_id", "session_id"]
REVENUE = "purchase_revenue_usd"
# Steps of the expected value in one job, and the largest change of a value, relative to all, at which it has settled.
STEPS, SETTLED = 8, 1e-12
# Longer than any session; the search ends where no path is frequent.
ANY_LENGTH, LOCAL_ITEMS = 1_000_000, 32_000_000


def page_of(location: Column) -> Column:
    """A page's address without query and fragment."""
    return F.substring_index(F.substring_index(location, "?", 1), "#", 1)


def _timeline(ev: DataFrame) -> DataFrame:
    """Views and revenue of each session per second and page; the page is NULL for events that view none."""
    page = F.when(is_page_view(), page_of(F.col("page_location")))
    rows = ev.filter(F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull())
    return rows.groupBy(*SESSION, F.col("event_timestamp").alias("at"), page.alias("page")).agg(
        event_count().alias("views"), F.when(F.count(REVENUE) > 0, exact_revenue_sum()).alias("revenue"))


def page_moves(ev: DataFrame) -> DataFrame:
    """How often a view of ``page`` was directly followed by one of ``next_page``, NULL at the end of a session."""
    views = _timeline(ev.filter(is_page_view() & F.col("page_location").isNotNull()))
    following = F.lead("page").over(Window.partitionBy(*SESSION).orderBy("at", "page"))
    # Views of one page in one second follow each other.
    moves = F.array(F.struct(following.alias("next_page"), F.lit(1).cast("long").alias("times")),
                    F.struct(F.col("page").alias("next_page"), (F.col("views") - 1).alias("times")))
    return (views.select("page", moves.alias("moves")).select("page", F.inline("moves")).filter("times > 0")
            .groupBy("page", "next_page").agg(F.sum("times").alias("times")))


def page_credits(ev: DataFrame) -> DataFrame:
    """Revenue of each page: what sessions earned while it was the last page viewed."""
    until_now = Window.partitionBy(*SESSION).orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    viewed = F.max(F.when(F.col("page").isNotNull(), F.struct("at", "page"))).over(until_now)["page"]
    credited = _timeline(ev.filter(is_page_view() | F.col(REVENUE).isNotNull())).withColumn("last_page", viewed)
    return (credited.filter("last_page IS NOT NULL AND revenue IS NOT NULL")
            .groupBy(F.col("last_page").alias("page")).agg(F.sum("revenue").cast("double").alias("revenue")))


def page_value(ev: DataFrame, folder: str) -> DataFrame:
    """Revenue expected in the rest of a session from each view of a page: page, page_views, value_usd.

    The pages form a Markov chain that ends with the session. A page's value is
    what it earns itself plus the values of the pages that follow, by how often
    they do. Values are passed back along the moves until they settle; each job
    passes them ``STEPS`` times and writes them to the new ``folder``. No page
    keeps a visitor for ever, so they do settle.
    """
    spark = ev.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    moves = kept(page_moves(ev), "moves")
    views = moves.groupBy("page").agg(F.sum("times").alias("page_views"))
    pages = kept(views.join(page_credits(ev), "page", "left").select(
        "page", "page_views", (F.coalesce("revenue", F.lit(0.0)) / F.col("page_views")).alias("own")), "pages")
    shares = kept(moves.filter("next_page IS NOT NULL").join(pages, "page").select(
        "page", "next_page", (F.col("times") / F.col("page_views")).alias("share")), "shares")

    def passed_back(values: DataFrame) -> DataFrame:
        ahead = (shares.join(values.select(F.col("page").alias("next_page"), "value"), "next_page")
                 .groupBy("page").agg(F.sum(F.col("share") * F.col("value")).alias("ahead")))
        return pages.join(ahead, "page", "left").select("page", (F.col("own") + F.coalesce("ahead", F.lit(0.0))).alias("value"))

    values, job = pages.select("page", F.col("own").alias("value")), 0
    while True:
        for _ in range(STEPS - 1):
            values = passed_back(values)
        before = values.withColumnRenamed("value", "before")
        values = kept(passed_back(values).join(before, "page"), f"values-{job}")
        change = values.agg(F.max(F.abs(F.col("value") - F.col("before"))).alias("change"), F.max(F.abs("value")).alias("size")).first()
        if not change.size or change.change <= SETTLED * change.size:
            return pages.join(values, "page").select("page", "page_views", F.col("value").alias("value_usd"))
        values, job = values.select("page", "value"), job + 1


def frequent_paths(ev: DataFrame, share: float = 0.005, at_least: int = 5) -> DataFrame:
    """Sequences of pages that at least ``share`` of all sessions with a page view contain, and ``at_least`` so many.

    Other pages may lie between those of a path, and a page may come again.
    Returns path, pages, sessions and share. Only pages that enough sessions
    view can be part of a path, so the others are dropped before sessions are
    put in one row each.
    """
    views = _timeline(ev.filter(is_page_view() & F.col("page_location").isNotNull()))
    in_order = Window.partitionBy(*SESSION).orderBy("at", "page")
    views = views.withColumn("_before", F.lag("page").over(in_order)).filter("NOT page <=> _before")
    total = views.select(*SESSION).distinct().count()
    # The smallest whole number of sessions that reaches the share.
    least = max(ceil(Fraction(str(share)) * total), at_least)
    common = views.groupBy("page").agg(F.count_distinct(*SESSION).alias("sessions")).filter(F.col("sessions") >= least).select("page")
    steps = F.transform(F.array_sort(F.collect_list(F.struct("at", "page"))), lambda view: F.array(view["page"]))
    sessions = views.join(common, "page").groupBy(*SESSION).agg(steps.alias("sequence"))
    seen = max(sessions.count(), 1)
    # Half a session below the limit, so that rounding can't move it.
    found = PrefixSpan(minSupport=min((least - 0.5) / seen, 1.0), maxPatternLength=ANY_LENGTH,
                       maxLocalProjDBSize=LOCAL_ITEMS).findFrequentSequentialPatterns(sessions.select("sequence"))
    return found.filter((F.size("sequence") > 1) & (F.col("freq") >= least)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("pages"),
        F.col("freq").alias("sessions"), (F.col("freq") / F.lit(max(total, 1))).alias("share"))
