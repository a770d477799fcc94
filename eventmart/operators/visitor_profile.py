"""The behavioural visitor profile and its parts.

Plan, chosen so that no visitor's rows are ever gathered in one place (one
automated visitor can hold a large share of all events) and events are
scanned once:

1. Every event becomes one *session record* (kind ``session``, keyed by its
   session id), one *acquisition record* (keyed by its day and traffic
   triple, the first-touch candidates) and one *value record* per
   distinct-count or most-frequent measure (kind ``day``, ``page``, ``txn``,
   ``page_title``, ``device_category`` and so on, keyed by the value).
2. One ``groupBy(visitor, session, kind, value)`` with map-side partial
   aggregation turns session records into per-session sums, minima and
   maxima (bounces are a flag on them) and value records into counts.
3. One ``groupBy(visitor)`` rolls sessions up and reads distinct counts
   (the number of values of a kind) and most-frequent values (the top
   count of a kind) from the value counts. Nothing is collected into sets.
4. The dataset's latest day is a one-row aggregate joined by broadcast.

Decimal columns are computed in exact decimal arithmetic and rounded half
away from zero to their declared scale. ``session_summary`` serves the
single-purpose bounce query; ``visitor_parts`` composes the same profile
from reusable blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.aggregates import any_flag, exact_revenue_sum
from eventmart.functions.columns import (
    days_between,
    is_page_view,
    null_last_key,
    per_session,
    revenue_flag,
    to_fixed,
    visitor_type,
)
from eventmart.sources.schemas import PROFILE_LAYOUT

VISITOR = "user_pseudo_id"

# Output column ← input column for the most-frequent attributes, in profile order.
PREFERENCE_COLUMNS = [
    ("most_visited_page_title", "page_title"),
    ("preferred_device", "device_category"),
    ("preferred_platform", "platform"),
    ("country", "geo_country"),
    ("city", "geo_city"),
    ("browser", "device_browser"),
    ("operating_system", "device_os"),
]

JOURNEY_COLUMNS = [
    "user_pseudo_id", "first_seen_date", "last_seen_date", "total_sessions", "total_events",
    "days_since_first_visit", "days_since_last_visit", "active_days", "visitor_type",
]
COMMERCE_COLUMNS = [
    "user_pseudo_id", "has_converted", "is_high_value", "total_revenue_usd",
    "total_transactions", "avg_revenue_per_session",
]
NAVIGATION_COLUMNS = [
    "user_pseudo_id", "total_pageviews", "unique_pages_visited", "avg_pages_per_session",
    "bounce_sessions", "bounce_rate", "total_engagement_sec", "avg_engagement_sec_per_session",
    "avg_session_number",
]
PREFERENCES_COLUMNS = ["user_pseudo_id"] + [out for out, _ in PREFERENCE_COLUMNS]
ACQUISITION_COLUMNS = [
    "user_pseudo_id", "acquisition_source", "acquisition_medium", "acquisition_campaign",
]
PROFILE_COLUMNS = [
    "user_pseudo_id", "first_seen_date", "last_seen_date", "total_sessions", "total_events",
    "days_since_first_visit", "days_since_last_visit", "active_days", "visitor_type",
    "has_converted", "is_high_value", "total_revenue_usd", "total_transactions",
    "avg_revenue_per_session", "total_pageviews", "unique_pages_visited",
    "most_visited_page_title", "avg_pages_per_session", "bounce_sessions", "bounce_rate",
    "total_engagement_sec", "avg_engagement_sec_per_session", "avg_session_number",
    "preferred_device", "preferred_platform", "acquisition_source", "acquisition_medium",
    "acquisition_campaign", "country", "city", "browser", "operating_system",
]


_ACQUISITION_TYPE = ("struct<event_date_isnull:boolean,event_date:date,"
                     "traffic_source_isnull:boolean,traffic_source:string,"
                     "traffic_medium_isnull:boolean,traffic_medium:string,"
                     "traffic_campaign_isnull:boolean,traffic_campaign:string>")


def acquisition_key() -> Column:
    """Earliest day first, then source, medium and campaign ascending, NULL after values."""
    fields = []
    for c in ("event_date", "traffic_source", "traffic_medium", "traffic_campaign"):
        isnull, value = null_last_key(c)
        fields += [isnull.alias(f"{c}_isnull"), value.alias(c)]
    return F.struct(*fields)


def session_summary(ev: DataFrame) -> DataFrame:
    """One row per (visitor, session id), NULL ids as groups, with the measures
    the profile rolls up and a ``bounced`` flag: exactly one page-view event
    and net revenue exactly zero."""
    pv = is_page_view()
    rev = F.col("purchase_revenue_usd")
    s = ev.groupBy(VISITOR, "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(pv).alias("pageviews"),
        exact_revenue_sum().alias("revenue"),
        any_flag(rev > 0).alias("has_positive_row"),
        F.sum(F.coalesce(F.col("engagement_time_msec"), F.lit(0))).alias("engagement_msec"),
        F.sum("ga_session_number").alias("session_number_sum"),
        F.count("ga_session_number").alias("session_number_rows"),
        F.min("event_date").alias("session_date"),
        F.max("event_date").alias("last_date"),
        F.min(acquisition_key()).alias("acquisition"),
    )
    return s.withColumn(
        "bounced", (F.col("pageviews") == 1) & (F.col("revenue") == 0))


def bounced_sessions(ev: DataFrame) -> DataFrame:
    """Sessions that bounced: exactly one page-view event (copies count twice)
    and net revenue exactly zero. Other events and engagement do not matter."""
    return (session_summary(ev).filter("bounced")
            .select(VISITOR, "session_id", "session_date", F.col("events").alias("total_events")))


def most_frequent_of(counts: DataFrame, kind: str) -> Column:
    """Aggregate over value-count rows (visitor, kind, value, rows): the most frequent value of
    one kind, NULL competing as a value; ties go to the smallest value, NULL last."""
    rank = F.struct((-F.col("rows")).alias("neg_rows"), F.col("value").isNull().alias("isnull"),
                    F.col("value").alias("value"))
    return F.min(F.when(F.col("kind") == kind, rank))["value"]


def latest_event_date(ev: DataFrame) -> DataFrame:
    """One row: the greatest ``event_date`` of all events."""
    return ev.agg(F.max("event_date").alias("latest_event_date"))


_PROFILE_INPUTS = ["user_pseudo_id", "session_id", "event_date", "event_name", "page_title",
                   "page_location", "transaction_id", "purchase_revenue_usd", "engagement_time_msec",
                   "ga_session_number", "traffic_source", "traffic_medium", "traffic_campaign",
                   "device_category", "platform", "geo_country", "geo_city", "device_browser",
                   "device_os"]


# Kinds of value records: what is counted or ranked per visitor besides sessions.
PREFERENCE_KINDS = [src for _, src in PREFERENCE_COLUMNS]
ALL_KINDS = ["acquisition", "day", "page", "txn", *PREFERENCE_KINDS]
# What visitors did, and what they used or where they were: about as many values each.
DONE_KINDS = ["acquisition", "day", "page", "txn", "page_title"]
USED_KINDS = [kind for kind in ALL_KINDS if kind not in DONE_KINDS]


def _records(ev: DataFrame, kinds: list[str], sessions: bool = True) -> DataFrame:
    """Each event as its session record, if ``sessions``, plus its value records of ``kinds`` (step 1)."""
    pv = is_page_view()
    no_acquisition = F.lit(None).cast(_ACQUISITION_TYPE)
    session_record = F.struct(
        F.lit("session").alias("kind"), F.col("session_id").alias("session"),
        F.lit(None).cast("string").alias("value"), no_acquisition.alias("acquisition"),
        F.lit(True).alias("is_session"))
    # The acquisition candidate is part of the grouping key, so the large
    # first aggregation keeps fixed-width buffers only (a hash aggregate).
    acquisition_record = F.struct(
        F.lit("acquisition").alias("kind"), F.lit(None).cast("long").alias("session"),
        F.lit(None).cast("string").alias("value"), acquisition_key().alias("acquisition"),
        F.lit(False).alias("is_session"))

    def value_record(kind: str, value: Column, keep: Column | None = None) -> Column:
        keep = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
        return F.when(keep, F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("long").alias("session"),
                                     value.cast("string").alias("value"),
                                     no_acquisition.alias("acquisition"),
                                     F.lit(False).alias("is_session")))

    values = {
        "acquisition": acquisition_record,
        "day": value_record("day", F.col("event_date"), F.col("event_date").isNotNull()),
        "page": value_record("page", F.col("page_location"), pv & F.col("page_location").isNotNull()),
        "txn": value_record("txn", F.col("transaction_id"),
                            (F.col("purchase_revenue_usd") > 0) & F.col("transaction_id").isNotNull()),
        "page_title": value_record("page_title", F.col("page_title"), pv),
        **{src: value_record(src, F.col(src)) for _, src in PREFERENCE_COLUMNS[1:]},
    }
    records = [session_record] * sessions + [values[kind] for kind in kinds]
    # Explode first and drop the absent records after: both steps stay in
    # generated code, unlike a lambda filter over the array.
    return (ev.select(*_PROFILE_INPUTS, F.explode(F.array(*records)).alias("r"))
            .filter(F.col("r").isNotNull()))


def _per_group(records: DataFrame) -> DataFrame:
    """Per-session measures and per-value counts in one aggregation (step 2).

    Measures read their inputs only on session records, so each event
    counts once in them however many value records it also produced.
    """
    on_session = F.col("r.is_session")
    pv = is_page_view()
    rev = F.col("purchase_revenue_usd")
    s = lambda c: F.when(on_session, c)
    grouped = records.groupBy(VISITOR, F.col("r.kind").alias("kind"), F.col("r.session").alias("session"),
                              F.col("r.value").alias("value"), F.col("r.acquisition").alias("acquisition"))
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(on_session & pv).alias("pageviews"),
        exact_revenue_sum(s(rev)).alias("revenue"),
        any_flag(on_session & (rev > 0)).alias("has_positive_row"),
        F.sum(s(F.coalesce(F.col("engagement_time_msec"), F.lit(0)))).alias("engagement_msec"),
        F.sum(s(F.col("ga_session_number"))).alias("session_number_sum"),
        F.count(s(F.col("ga_session_number"))).alias("session_number_rows"),
        F.min(s(F.col("event_date"))).alias("session_date"),
        F.max(s(F.col("event_date"))).alias("last_date"),
    )


def _per_visitor(groups: DataFrame) -> DataFrame:
    """Sessions rolled up and value counts read, per visitor (step 3)."""
    kind = F.col("kind")
    is_session = kind == "session"
    sess = lambda c: F.when(is_session, c)
    bounced = is_session & (F.col("pageviews") == 1) & (F.col("revenue") == 0)
    return groups.groupBy(VISITOR).agg(
        F.min(sess(F.col("session_date"))).alias("first_seen_date"),
        F.max(sess(F.col("last_date"))).alias("last_seen_date"),
        F.count(sess(F.col("session"))).alias("total_sessions"),
        F.sum(sess(F.col("rows"))).alias("total_events"),
        F.max(sess(F.col("has_positive_row"))).alias("has_converted"),
        F.sum(sess(F.col("revenue"))).alias("revenue"),
        F.sum(sess(F.col("pageviews"))).alias("total_pageviews"),
        F.count_if(bounced).alias("bounce_sessions"),
        F.sum(sess(F.col("engagement_msec"))).alias("engagement_msec"),
        F.sum(sess(F.col("session_number_sum"))).alias("session_number_sum"),
        F.sum(sess(F.col("session_number_rows"))).alias("session_number_rows"),
        F.min(F.when(kind == "acquisition", F.col("acquisition"))).alias("acquisition"),
        F.count_if(kind == "day").alias("active_days"),
        F.count_if(kind == "page").alias("unique_pages_visited"),
        F.count_if(kind == "txn").alias("total_transactions"),
        *[most_frequent_of(groups, src).alias(out) for out, src in PREFERENCE_COLUMNS],
    )


# Digits of a measure before its declared precision is checked.
WIDE = 30


def profile_columns(visitors: DataFrame) -> DataFrame:
    """The 32 profile columns from per-visitor intermediate measures.

    ``visitors`` has one row per visitor with: first_seen_date,
    last_seen_date, latest_event_date, total_sessions, total_events,
    active_days, has_converted, revenue (exact decimal), total_transactions,
    total_pageviews, unique_pages_visited, bounce_sessions, engagement_msec,
    session_number_sum, session_number_rows, acquisition (a struct with
    traffic_source, traffic_medium, traffic_campaign) and the seven
    most-frequent columns. Decimals are rounded to their declared scale, but they
    and the counts keep room for any value; the layout check reports those that
    don't fit.
    """
    n = F.col("total_sessions")
    revenue = F.col("revenue")
    engagement_sec = F.col("engagement_msec").cast("decimal(24,0)") / F.lit(1000)
    acq = F.col("acquisition")
    exprs = {
        "user_pseudo_id": F.col(VISITOR),
        "first_seen_date": F.col("first_seen_date"),
        "last_seen_date": F.col("last_seen_date"),
        "total_sessions": n.cast("bigint"),
        "total_events": F.col("total_events").cast("bigint"),
        "days_since_first_visit": days_between("first_seen_date", "last_seen_date"),
        "days_since_last_visit": days_between("last_seen_date", "latest_event_date"),
        "active_days": F.col("active_days").cast("bigint"),
        "visitor_type": visitor_type(n),
        "has_converted": F.col("has_converted").cast("smallint"),
        "is_high_value": revenue_flag(revenue).cast("smallint"),
        "total_revenue_usd": to_fixed(revenue, WIDE, 2),
        "total_transactions": F.col("total_transactions").cast("bigint"),
        "avg_revenue_per_session": per_session(revenue, n, WIDE, 2),
        "total_pageviews": F.col("total_pageviews").cast("bigint"),
        "unique_pages_visited": F.col("unique_pages_visited").cast("bigint"),
        "avg_pages_per_session": per_session(F.col("total_pageviews"), n, WIDE, 2),
        "bounce_sessions": F.coalesce(F.col("bounce_sessions"), F.lit(0)).cast("bigint"),
        "bounce_rate": per_session(F.coalesce(F.col("bounce_sessions"), F.lit(0)), n, WIDE, 4),
        "total_engagement_sec": to_fixed(engagement_sec, WIDE, 2),
        "avg_engagement_sec_per_session": per_session(engagement_sec, n, WIDE, 2),
        "avg_session_number": to_fixed(
            F.try_divide(F.col("session_number_sum").cast("decimal(24,0)"),
                         F.when(F.col("session_number_rows") > 0,
                                F.col("session_number_rows").cast("decimal(20,0)"))), WIDE, 2),
        "acquisition_source": acq["traffic_source"],
        "acquisition_medium": acq["traffic_medium"],
        "acquisition_campaign": acq["traffic_campaign"],
    }
    for out, _ in PREFERENCE_COLUMNS:
        exprs[out] = F.col(out)
    return visitors.select(*[exprs[c].alias(c) for c in PROFILE_COLUMNS])


def _with_latest_day(visitors: DataFrame, ev: DataFrame) -> DataFrame:
    """Attach the data's latest day. Only event_date is read for it: a light columnar scan."""
    return visitors.crossJoin(F.broadcast(latest_event_date(ev)))


def _visitors(ev: DataFrame, kinds: list[str]) -> DataFrame:
    """Per-visitor measures, the NULL visitor included. Those read from value
    records are right only for the ``kinds`` asked for."""
    return _per_visitor(_per_group(_records(ev.select(*_PROFILE_INPUTS), kinds)))


# How the measures of a group add up when groups of several loads meet.
GROUP_KEYS = [VISITOR, "kind", "session", "value", "acquisition"]
GROUP_MEASURES = {
    "rows": F.sum, "pageviews": F.sum, "revenue": F.sum, "has_positive_row": F.max, "engagement_msec": F.sum,
    "session_number_sum": F.sum, "session_number_rows": F.sum, "session_date": F.min, "last_date": F.max,
}


def profile_groups(ev: DataFrame) -> DataFrame:
    """Sessions and value counts of every visitor: all that the profile needs of the events.

    For stored events, which are cheap to read again. Sessions and two halves of
    the values are aggregated apart, so no task holds all groups of its events,
    and a value has its count alone beside it instead of all session measures.
    """
    ev = ev.select(*_PROFILE_INPUTS)
    groups = _per_group(_records(ev, []))
    for kinds in (DONE_KINDS, USED_KINDS):
        key = [F.col(f"r.{name}").alias(name) for name in ("kind", "value", "acquisition")]
        counts = _records(ev, kinds, sessions=False).groupBy(VISITOR, *key).agg(F.count(F.lit(1)).alias("rows"))
        groups = groups.unionByName(counts, allowMissingColumns=True)
    return groups


def combine_profile_groups(groups: DataFrame) -> DataFrame:
    """One row for each group where ``groups`` has one from each of several loads."""
    return groups.groupBy(*GROUP_KEYS).agg(*[
        add(name).cast(groups.schema[name].dataType).alias(name) for name, add in GROUP_MEASURES.items()])


def profile_of_groups(groups: DataFrame) -> DataFrame:
    """The profile, with room for any value, from its groups instead of events."""
    latest = groups.agg(F.max("last_date").alias("latest_event_date"))
    return profile_columns(_per_visitor(groups).crossJoin(F.broadcast(latest)))


def _profile_part(ev: DataFrame, kinds: list[str], columns: list[str]) -> DataFrame:
    """Profile columns that don't depend on the latest day, from the records they need."""
    visitors = _visitors(ev, kinds).withColumn("latest_event_date", F.lit(None).cast("date"))
    return in_declared_types(profile_columns(visitors).select(*columns))


def in_declared_types(profile: DataFrame) -> DataFrame:
    """Profile columns in their declared types. A value too large for its type is
    an error here; the layout check reports it."""
    types = {name: dtype for name, dtype, _ in PROFILE_LAYOUT}
    return profile.select(*[F.col(c).cast(types[c]).alias(c) for c in profile.columns])


def wide_visitor_profile(ev: DataFrame) -> DataFrame:
    """The profile with room for any value, as the checks and the refresh read it."""
    return profile_columns(_with_latest_day(_visitors(ev, ALL_KINDS), ev))


def wide_profile_of_stored(ev: DataFrame) -> DataFrame:
    """``wide_visitor_profile`` of stored events: they are read several times, and a task needs less memory."""
    return profile_columns(_with_latest_day(_per_visitor(profile_groups(ev)), ev))


def dim_visitor_profile(ev: DataFrame) -> DataFrame:
    """Behavioural profile, one row per visitor, 32 columns: journey, segment,
    revenue, navigation, engagement, preferences and acquisition."""
    return in_declared_types(wide_visitor_profile(ev))


def visitor_journey(ev: DataFrame) -> DataFrame:
    """First and last dates, sessions, events, spans, recency against the
    data's latest day, active days and New/Returning."""
    return in_declared_types(profile_columns(_with_latest_day(_visitors(ev, ["day"]), ev)).select(*JOURNEY_COLUMNS))


def visitor_commerce(ev: DataFrame) -> DataFrame:
    """Conversion and high-value flags, net revenue, transactions and revenue per session."""
    return _profile_part(ev, ["txn"], COMMERCE_COLUMNS)


def visitor_navigation(ev: DataFrame) -> DataFrame:
    """Page views, distinct pages, pages per session, bounces and bounce rate,
    engagement and mean session number."""
    return _profile_part(ev, ["page"], NAVIGATION_COLUMNS)


def visitor_preferences(ev: DataFrame) -> DataFrame:
    """The most frequent page title, device, platform, country, city, browser
    and system per visitor, NULL competing as a value."""
    return _profile_part(ev, PREFERENCE_KINDS, PREFERENCES_COLUMNS)


def visitor_acquisition(ev: DataFrame) -> DataFrame:
    """Source, medium and campaign of one event on the visitor's first day."""
    first = ev.groupBy(VISITOR).agg(F.min(acquisition_key()).alias("first"))
    return first.select(VISITOR, F.col("first.traffic_source").alias("acquisition_source"),
                        F.col("first.traffic_medium").alias("acquisition_medium"),
                        F.col("first.traffic_campaign").alias("acquisition_campaign"))


def most_frequent_non_null(ev: DataFrame) -> DataFrame:
    """Per visitor and preference attribute, the most frequent non-NULL value
    (ties to the smallest); NULL only when the visitor has no non-NULL value.

    Page titles count over page views only; the other attributes over all rows.
    """
    pv = is_page_view()
    items = [F.struct(F.lit("page_title").alias("attribute"),
                      F.when(pv, F.col("page_title")).alias("value"))]
    items += [F.struct(F.lit(src).alias("attribute"), F.col(src).alias("value"))
              for _, src in PREFERENCE_COLUMNS[1:]]
    stacked = ev.select(VISITOR, F.inline(F.array(*items)))
    counts = stacked.groupBy(VISITOR, "attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct(F.col("value").isNull().alias("isnull"),
                          (-F.col("rows")).alias("neg_rows"), F.col("value").alias("value")))
    return counts.groupBy(VISITOR, "attribute").agg(best["value"].alias("value"))

