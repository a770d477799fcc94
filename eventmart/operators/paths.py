"""Session paths: durations, landing and exit pages, and page-to-page moves.

Durations and landing/exit pages are per-session aggregates (min/max of
ordered structs), so they aggregate partially and never hold a session's
rows together. Page transitions need each view's predecessor. A session is cut
into spans of time: views are paired within a span, and the last view of a span
with the first view of the session's next one. So a runaway session is spread
over as many groups as it has spans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import is_page_view

SESSION = ["user_pseudo_id", "session_id"]

# Length of the spans that a session is cut into.
SPAN_SECONDS = 600


def session_durations(ev: DataFrame) -> DataFrame:
    """Per (visitor, session id) with a known id and time: first and last event
    time, duration in whole seconds and event count (copies counted)."""
    rows = ev.filter(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    agg = rows.groupBy(*SESSION).agg(
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"))
    return agg.select(
        *SESSION, "first_event_at", "last_event_at",
        (F.unix_seconds("last_event_at") - F.unix_seconds("first_event_at")).alias("duration_sec"),
        "events")


def session_page_views(ev: DataFrame, visitor_known: bool) -> DataFrame:
    """Page views with a known session id, time and URL (and visitor, if asked)."""
    cond = (is_page_view() & F.col("session_id").isNotNull()
            & F.col("event_timestamp").isNotNull() & F.col("page_location").isNotNull())
    if visitor_known:
        cond = cond & F.col("user_pseudo_id").isNotNull()
    return ev.filter(cond)


def landing_and_exit_pages(ev: DataFrame) -> DataFrame:
    """Per session, the URL of its first and of its last page view in time;
    ties in time go to the smaller URL for both."""
    views = session_page_views(ev, visitor_known=False)
    micros = F.unix_micros("event_timestamp")
    agg = views.groupBy(*SESSION).agg(
        F.min(F.struct(micros.alias("t"), F.col("page_location").alias("p"))).alias("first"),
        F.min(F.struct((-micros).alias("t"), F.col("page_location").alias("p"))).alias("last"),
        F.count(F.lit(1)).alias("page_views"))
    return agg.select(*SESSION, F.col("first.p").alias("landing_page"),
                      F.col("last.p").alias("exit_page"), "page_views")


def page_transitions(ev: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Moves from one page view to the next within sessions, counted per
    (from_page, to_page) over all sessions; rows ordered by time, then URL."""
    span = [*SESSION, "span"]
    views = session_page_views(ev, visitor_known=True).select(
        *SESSION, F.unix_micros("event_timestamp").alias("time"), F.col("page_location").alias("page")).withColumn(
        "span", F.floor(F.col("time") / (span_seconds * 1_000_000)))
    within = views.withColumn("from_page", F.lag("page").over(Window.partitionBy(*span).orderBy("time", "page")))
    view = F.struct("time", "page")
    ends = views.groupBy(*span).agg(F.min(view)["page"].alias("page"), F.max(view)["page"].alias("last"))
    between = ends.withColumn("from_page", F.lag("last").over(Window.partitionBy(*SESSION).orderBy("span")))
    moves = within.select("from_page", "page").unionAll(between.select("from_page", "page"))
    return (moves.filter("from_page is not null")
            .groupBy("from_page", F.col("page").alias("to_page")).agg(F.count(F.lit(1)).alias("transitions")))
