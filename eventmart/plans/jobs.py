"""Ready-to-run jobs: each takes a Spark session and a source folder (see
``eventmart.sources.exports``) and returns the job's result DataFrame.

They load the exports, flatten them into curated events and apply one
operator. Jobs that write (curated data, marts, catalog tables) keep their
output in a fresh folder under the session's checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import (
    activity,
    alerts,
    approx,
    attribution,
    audience,
    checks,
    flatten,
    identity,
    inventory,
    marts,
    models,
    page_paths,
    paths,
    reports,
    site_search,
    timelines,
    visitor_profile,
)
from eventmart.plans import pipeline
from eventmart.plans.runtime import work_dir
from eventmart.sources.exports import (
    APP_EXPORTS,
    CURATED_PRIOR,
    DATA_STREAMS,
    WEB_EXPORTS,
    WEB_UPDATES,
    load_exports,
    read_curated,
    read_web_exports,
    table_path,
)


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated events of both exports: the input of every mart and report."""
    ex = load_exports(spark, source_dir)
    return flatten.curated_events(ex.web, ex.app, ex.streams)


def flatten_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both nested exports flattened to the 33 curated columns, one row per raw row."""
    return events(spark, source_dir)


def dedupe_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-delivered raw rows dropped per export (all fields compared), then flattened."""
    ex = load_exports(spark, source_dir)
    work = work_dir(spark, "copies")
    return flatten.curated_events(flatten.dedupe_raw_events(ex.web, f"{work}/web"),
                                  flatten.dedupe_raw_events(ex.app, f"{work}/app"), ex.streams)


def analytics_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curated events as the 24-column analytics relation."""
    return flatten.analytics_view(events(spark, source_dir))


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per visitor: lifetime dates and span, greatest-value attributes, net revenue
    (unrounded) and distinct positive-revenue transactions."""
    return marts.dim_users(events(spark, source_dir))


def dim_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (visitor, session id): events, distinct pages viewed, greatest-value attributes,
    engagement, revenue and conversion."""
    return marts.dim_sessions(events(spark, source_dir))


def fact_daily_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily event measures by event name, place, device, platform and traffic."""
    return marts.fact_daily_events(events(spark, source_dir))


def fact_page_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page-view measures by day, page title and URL, country, device and source."""
    return marts.fact_page_performance(events(spark, source_dir))


def dim_visitor_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural profile, one row per visitor, 32 columns: journey, segment, revenue, navigation,
    engagement, preferences and acquisition."""
    return visitor_profile.dim_visitor_profile(events(spark, source_dir))


def visitor_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last dates, sessions, events, spans, recency against the data's latest day, active
    days and New/Returning."""
    return visitor_profile.visitor_journey(events(spark, source_dir))


def visitor_commerce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion and high-value flags, net revenue, transactions and revenue per session."""
    return visitor_profile.visitor_commerce(events(spark, source_dir))


def visitor_navigation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views, distinct pages, pages per session, bounces and bounce rate, engagement and mean
    session number."""
    return visitor_profile.visitor_navigation(events(spark, source_dir))


def visitor_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent page title, device, platform, country, city, browser and system per
    visitor, NULL competing as a value."""
    return visitor_profile.visitor_preferences(events(spark, source_dir))


def visitor_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source, medium and campaign of one event on the visitor's first day."""
    return visitor_profile.visitor_acquisition(events(spark, source_dir))


def bounced_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions that bounced: exactly one page-view event (copies count twice) and net revenue
    exactly zero. Other events and engagement do not matter."""
    return visitor_profile.bounced_sessions(events(spark, source_dir))


def most_frequent_non_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visitor and preference attribute, the most frequent non-NULL value (ties to the
    smallest); NULL only when the visitor has no non-NULL value."""
    return visitor_profile.most_frequent_non_null(events(spark, source_dir))


# Reports over curated events -------------------------------------------------

def channel_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and channel (source, medium, campaign): visitors, sessions, net revenue and
    positive-revenue transactions."""
    return reports.channel_daily_summary(events(spark, source_dir))


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source, medium and campaign: visitors, sessions, sessions whose revenue within the
    campaign is positive, and net revenue."""
    return reports.campaign_performance(events(spark, source_dir))


def geo_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per country, region and city: visitors, events, net revenue and transactions."""
    return reports.geo_revenue(events(spark, source_dir))


def daily_ecommerce_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: purchases, refunds, gross, refunded and net revenue, positive-revenue transactions
    and items sold on them."""
    return reports.daily_ecommerce_summary(events(spark, source_dir))


def refunded_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions with at least one negative-revenue row: purchased, refunded and net amounts,
    whether the refund was full, and visitors."""
    return reports.refunded_transactions(events(spark, source_dir))


def duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions recorded on two or more positive-revenue rows (such as re-delivered purchases),
    with their rows, visitors and summed revenue."""
    return reports.duplicate_transactions(events(spark, source_dir))


def converted_not_high_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors with a positive-revenue row whose net revenue is not positive (typically after
    refunds): gross and net revenue."""
    return reports.converted_not_high_value(events(spark, source_dir))


def latest_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per visitor, lifetime value and currency from the latest event carrying one; ties go to the
    larger value, then the smaller currency (NULL last)."""
    return reports.latest_lifetime_value(events(spark, source_dir))


def hourly_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events and distinct visitors per UTC hour and event name."""
    return reports.hourly_event_counts(events(spark, source_dir))


def top_pages_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the ``k`` most viewed page URLs (ties to the smaller URL)."""
    return reports.top_pages_by_day(events(spark, source_dir))


def heavy_visitors_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``k`` visitors with most events, with sessions, active days and their share of all
    events of known visitors."""
    return reports.heavy_visitors_top(events(spark, source_dir))


def checkout_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session day: sessions (visitor and id known) that viewed an item, added to cart, began
    checkout and purchased (positive revenue), with the share of item-viewing sessions that
    purchased."""
    return reports.checkout_funnel(events(spark, source_dir))


def referrer_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and referring host: page views, visitors and sessions."""
    return reports.referrer_traffic(events(spark, source_dir))


def page_exit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page URL: page views in sessions, entrances, exits and exit rate."""
    return reports.page_exit_rates(events(spark, source_dir))


def channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, purchase revenue credited to the first session that led to a purchase, to the
    last one and evenly to all."""
    return attribution.channel_attribution(events(spark, source_dir))


def audience_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct visitors per week, month and whole period, by country and device, from a stored summary."""
    ev = events(spark, source_dir).select("user_pseudo_id", "event_date", "geo_country", "device_category")
    return audience.audience_counts(audience.store_summary(ev, work_dir(spark, "audience")))


def restore_session_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions once events without a session id are given the one they belong to."""
    return timelines.restore_session_ids(events(spark, source_dir))


def visitor_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's country and device with the periods in which they were valid."""
    return timelines.attribute_history(events(spark, source_dir), ["geo_country", "device_category"])


def peak_concurrent_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most visitors present at the same moment of each UTC date, and when."""
    return timelines.peak_concurrent_visitors(events(spark, source_dir))


def return_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days until new visitors come back, per acquisition medium, counting those who may still return."""
    return timelines.return_curve(events(spark, source_dir), visitor_profile.acquisition_key())


def page_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue expected in the rest of a session from each view of a page."""
    return page_paths.page_value(events(spark, source_dir), work_dir(spark, "page-value"))


def frequent_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page sequences of any length that at least 0.5% of all sessions share."""
    return page_paths.frequent_paths(events(spark, source_dir))


def site_search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site-search term: searches, visitors, sessions and sessions that went on to purchase."""
    ex = load_exports(spark, source_dir)
    return site_search.site_search_terms(ex.web, ex.app, ex.streams)


def daily_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: active visitors, those first seen that day, and the rest."""
    return activity.daily_active_visitors(events(spark, source_dir))


def rolling_active_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day present: distinct visitors that day (dau), in the trailing 7 days (wau) and in the
    trailing 28 days (mau). Days without events still count inside later days' windows."""
    return activity.rolling_active_visitors(events(spark, source_dir))


def retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly retention: visitors grouped by the Monday of their first active week, counted in each
    later week (by whole weeks since) they are active."""
    return activity.retention_cohorts(events(spark, source_dir))


def session_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (visitor, session id) with a known id and time: first and last event time, duration in
    whole seconds and event count (copies counted)."""
    return paths.session_durations(events(spark, source_dir))


def landing_and_exit_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session, the URL of its first and of its last page view in time; ties in time go to the
    smaller URL for both."""
    return paths.landing_and_exit_pages(events(spark, source_dir))


def page_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Moves from one page view to the next within sessions, counted per (from_page, to_page) over
    all sessions; rows ordered by time, then URL."""
    return paths.page_transitions(events(spark, source_dir))


def approx_unique_visitors_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day (NULL as a group): estimated distinct visitors and distinct (visitor, session)
    pairs."""
    return approx.approx_unique_visitors_by_day(events(spark, source_dir))


def approx_page_engagement_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page URL: exact page views, estimated median and 90th percentile engagement time over
    the views that report one."""
    return approx.approx_page_engagement_quantiles(events(spark, source_dir))


def approx_fact_daily_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily events fact with sketched distinct users and sessions; the other measures stay
    exact."""
    return approx.approx_fact_daily_events(events(spark, source_dir))


# Inventory and data quality ---------------------------------------------------

def column_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per column: rows where it is NULL, and all rows."""
    return inventory.column_null_rates(events(spark, source_dir))


def stream_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export stream: registry name, rows, time range and rows stamped after retirement."""
    ex = load_exports(spark, source_dir)
    return inventory.stream_activity(flatten.curated_events(ex.web, ex.app, ex.streams), ex.streams)


def overlap_days_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days held both by earlier curated data and by the new exports, with both row counts."""
    prior = read_curated(spark, table_path(source_dir, CURATED_PRIOR))
    return inventory.overlap_days_report(prior, events(spark, source_dir))


def cross_stream_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signed-in customers seen in both exports, with browser and app-instance counts."""
    ex = load_exports(spark, source_dir)
    return inventory.cross_stream_visitors(ex.web, ex.app)


def event_param_key_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameter keys per export and event name, with filled value slots."""
    ex = load_exports(spark, source_dir)
    return (inventory.event_param_key_inventory(ex.web, WEB_EXPORTS)
            .unionByName(inventory.event_param_key_inventory(ex.app, APP_EXPORTS)))


def raw_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf fields and types of the two exports as their files declare them."""
    web = spark.read.parquet(table_path(source_dir, WEB_EXPORTS))
    app = spark.read.parquet(table_path(source_dir, APP_EXPORTS))
    return inventory.raw_schema_drift(spark, web, app)


def tracking_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a stream's event stopped, dropped or surged against the same weekday before."""
    return alerts.tracking_alerts(events(spark, source_dir))


def quarantine_invalid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing raw rows with reasons, as written to a quarantine folder while
    the passing rows are curated (both in a fresh work folder)."""
    root = work_dir(spark, "quarantine")
    return pipeline.quarantine_and_curate(
        spark, table_path(source_dir, WEB_EXPORTS), table_path(source_dir, APP_EXPORTS),
        table_path(source_dir, DATA_STREAMS), f"{root}/quarantine", f"{root}/curated")


def identity_stitching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Browser and app ids grouped into persons through shared signed-in user ids."""
    ex = load_exports(spark, source_dir)
    return identity.connected_persons(ex.web, ex.app)


# Behavioural models --------------------------------------------------------------

def automated_traffic_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag visitors whose behaviour looks automated, with the reasons."""
    return models.automated_traffic_detection(events(spark, source_dir))


def visitor_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster visitors into ``k`` behavioural segments from profile measures (recency, sessions,
    events, active days, engagement, revenue, page views)."""
    return models.visitor_segments(events(spark, source_dir))


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visitor's chance of a positive-revenue purchase in the next ``horizon_days``, from
    behaviour up to the data's latest day, by a model trained on past visitors' behaviour before
    an earlier cutoff and what they did after it."""
    return models.conversion_propensity(events(spark, source_dir))


# Checks on the marts and the profile -----------------------------------------

def _marts(ev: DataFrame) -> dict[str, DataFrame]:
    """The five marts built from one table of stored events."""
    return {
        "dim_users": marts.dim_users(ev),
        "dim_sessions": marts.dim_sessions(ev),
        "fact_daily_events": marts.fact_daily_events(ev),
        "fact_page_performance": marts.fact_page_performance(ev),
        "dim_visitor_profile": visitor_profile.wide_profile_of_stored(ev),
    }


MART_KEYS = {
    "dim_users": marts.DIM_USERS_KEY,
    "dim_sessions": marts.DIM_SESSIONS_KEY,
    "fact_daily_events": marts.FACT_DAILY_EVENTS_KEY,
    "fact_page_performance": marts.FACT_PAGE_PERFORMANCE_KEY,
    "dim_visitor_profile": marts.PROFILE_KEY,
}


def check_mart_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and duplicated keys of each mart at its grain."""
    built = _marts(_curated_once(spark, source_dir, work_dir(spark, "mart-keys")))
    return checks.check_mart_unique_keys({n: (df, MART_KEYS[n]) for n, df in built.items()})


def check_visitor_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor type is never NULL; 'New' means one session, 'Returning' more."""
    return checks.check_visitor_type(visitor_profile.wide_visitor_profile(events(spark, source_dir)))


def check_profile_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """High value exactly when stored revenue is positive; conversion is 0 or 1."""
    return checks.check_profile_flags(visitor_profile.wide_visitor_profile(events(spark, source_dir)))


def check_journey_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """First date not after last; day gaps not negative; at least one active day."""
    return checks.check_journey_dates(visitor_profile.wide_visitor_profile(events(spark, source_dir)))


def check_derived_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions positive; bounces not above sessions; per-session ratios match their stored inputs
    (revenue within a cent, pages to 2 and bounces to 4 decimals)."""
    return checks.check_derived_metrics(visitor_profile.wide_visitor_profile(events(spark, source_dir)))


def check_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile rows whose acquisition triple matches no event on the visitor's first day."""
    ev = events(spark, source_dir)
    return checks.check_acquisition(visitor_profile.wide_visitor_profile(ev), ev)


def conform_visitor_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the profile rows that fit the declared layout in ``analytics_conformed`` and keep the
    others apart. One row per (rejected row, column that doesn't fit); an empty result means that
    the whole profile is stored."""
    return pipeline.store_profile(spark, events(spark, source_dir), "analytics_conformed", f"{work_dir(spark, 'conformed')}/marts")


def reconcile_mart_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and event totals of the events and of each mart, which must agree."""
    ev = _curated_once(spark, source_dir, work_dir(spark, "mart-totals"))
    m = _marts(ev)
    return checks.reconcile_mart_totals(ev, m["dim_users"], m["dim_sessions"],
                                        m["fact_daily_events"], m["dim_visitor_profile"])


# Materializing and publishing the marts ---------------------------------------

def _curated_once(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Flatten the exports once into a curated folder and read it back, so
    the five marts scan flat Parquet instead of re-flattening raw exports."""
    return pipeline.flatten_raw_to_curated(
        spark, table_path(source_dir, WEB_EXPORTS), table_path(source_dir, APP_EXPORTS),
        table_path(source_dir, DATA_STREAMS), f"{root}/curated")


def create_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the ``analytics`` namespace: one managed table per mart,
    kept in a fresh folder under the session's checkpoint folder."""
    root = work_dir(spark, "analytics")
    curated = _curated_once(spark, source_dir, root)
    return pipeline.create_marts(spark, curated, "analytics", f"{root}/tables")


def refresh_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the exports into curated data, then rebuild and publish the
    five marts of ``analytics_published`` from it."""
    root = work_dir(spark, "refresh")
    curated = _curated_once(spark, source_dir, root)
    return pipeline.refresh_all_marts(spark, curated, "analytics_published", f"{root}/marts")


def run_into_chosen_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish web and app data apart: each export goes to its own curated folder and database,
    ``web_analytics`` and ``app_analytics``. Rows of each dataset as read back."""
    ex = load_exports(spark, source_dir)
    runs = []
    for run, raw in (("web", ex.web), ("app", ex.app)):
        root = work_dir(spark, f"{run}-only")
        rows = pipeline.run_into_targets(spark, raw, ex.streams, f"{root}/curated", f"{run}_analytics", f"{root}/marts")
        runs.append(rows.select(F.lit(run).alias("run"), "dataset", "rows"))
    return runs[0].unionByName(runs[1])


def restate_marts_after_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply late and corrected web events, rebuild and publish the marts of ``analytics_restated``,
    and report how each day's events and revenue changed."""
    ex = load_exports(spark, source_dir)
    root = work_dir(spark, "restated")
    updates = read_web_exports(spark, table_path(source_dir, WEB_UPDATES))
    return pipeline.restate_marts(spark, ex.web, ex.app, updates, ex.streams,
                                  f"{root}/curated", "analytics_restated", f"{root}/marts")
