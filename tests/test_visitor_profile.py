"""The visitor profile and the marts on small hand-built event tables."""

from decimal import Decimal

import pytest
from rows import curated, day
from eventmart.operators.visitor_profile import (
    PROFILE_COLUMNS,
    bounced_sessions,
    dim_visitor_profile,
    most_frequent_non_null,
)

PLACES = {
    "user_A": dict(device_category="desktop", platform="web", device_browser="Chrome",
                   device_os="Windows", geo_country="Mexico", geo_city="CDMX"),
    "user_B": dict(device_category="mobile", platform="web", device_browser="Chrome",
                   device_os="Android", geo_country="Mexico", geo_city="Guadalajara"),
    "user_C": dict(device_category="desktop", platform="web", device_browser="Safari",
                   device_os="macOS", geo_country="USA", geo_city="New York"),
}


def event(visitor, session, number, date, name, title, source, medium, campaign, eng,
          revenue=None, txn=None):
    return dict(user_pseudo_id=visitor, session_id=session, ga_session_number=number,
                event_date=day(date), event_name=name, page_title=title,
                page_location=f"https://shop.example/{title.lower()}",
                traffic_source=source, traffic_medium=medium, traffic_campaign=campaign,
                engagement_time_msec=eng, purchase_revenue_usd=revenue, transaction_id=txn,
                stream_id="s1", **PLACES[visitor])


THREE_VISITORS = [
    event("user_A", 11, 1, "2024-01-10", "page_view", "Home", "google", "organic", None, 5000),
    event("user_B", 21, 1, "2024-01-05", "page_view", "Blog", "facebook", "social", "summer", 3000),
    event("user_B", 21, 1, "2024-01-05", "scroll", "Blog", "facebook", "social", "summer", 2000),
    event("user_B", 22, 2, "2024-01-12", "page_view", "About", "direct", "(none)", None, 1500),
    event("user_C", 31, 1, "2024-01-08", "page_view", "Shop", "email", "newsletter", "promo_jan", 8000),
    event("user_C", 31, 1, "2024-01-08", "purchase", "Checkout", "email", "newsletter", "promo_jan",
          4000, 50.0, "txn_001"),
]

D = Decimal
EXPECTED = {
    "user_A": (day("2024-01-10"), day("2024-01-10"), 1, 1, 0, 2, 1, "New", 0, 0, D("0.00"), 0,
               D("0.00"), 1, 1, "Home", D("1.00"), 1, D("1.0000"), D("5.00"), D("5.00"), D("1.00"),
               "desktop", "web", "google", "organic", None, "Mexico", "CDMX", "Chrome", "Windows"),
    "user_B": (day("2024-01-05"), day("2024-01-12"), 2, 3, 7, 0, 2, "Returning", 0, 0, D("0.00"), 0,
               D("0.00"), 2, 2, "About", D("1.00"), 2, D("1.0000"), D("6.50"), D("3.25"), D("1.33"),
               "mobile", "web", "facebook", "social", "summer", "Mexico", "Guadalajara", "Chrome",
               "Android"),
    "user_C": (day("2024-01-08"), day("2024-01-08"), 1, 2, 0, 4, 1, "New", 1, 1, D("50.00"), 1,
               D("50.00"), 1, 1, "Shop", D("1.00"), 0, D("0.0000"), D("12.00"), D("12.00"), D("1.00"),
               "desktop", "web", "email", "newsletter", "promo_jan", "USA", "New York", "Safari",
               "macOS"),
}


def profile_of(spark, rows):
    return {r.user_pseudo_id: r for r in dim_visitor_profile(curated(spark, rows)).collect()}


def test_three_visitor_profile_matches_hand_derived_rows(spark):
    got = profile_of(spark, THREE_VISITORS)
    assert set(got) == set(EXPECTED)
    for visitor, expected in EXPECTED.items():
        assert tuple(got[visitor])[1:] == expected, visitor


def test_profile_schema_is_declared_layout(spark):
    df = dim_visitor_profile(curated(spark, THREE_VISITORS))
    assert df.columns == PROFILE_COLUMNS
    types = dict(df.dtypes)
    assert types["total_revenue_usd"] == "decimal(12,2)"
    assert types["bounce_rate"] == "decimal(8,4)"
    assert types["has_converted"] == "smallint"
    assert types["total_sessions"] == "int"


def test_single_page_view_without_revenue_is_a_bounce(spark):
    got = profile_of(spark, [event("user_A", 1, 1, "2024-01-01", "page_view", "Home", "g", "o", None, 10)])
    assert got["user_A"].bounce_sessions == 1
    assert got["user_A"].bounce_rate == Decimal("1.0000")


def test_acquisition_comes_from_the_first_date(spark):
    rows = [event("user_A", 1, 1, "2024-03-15", "page_view", "Home", "newsletter", "email", None, 1),
            event("user_A", 2, 2, "2024-03-01", "page_view", "Home", "google", "organic", None, 1)]
    assert profile_of(spark, rows)["user_A"].acquisition_source == "google"


def test_null_engagement_sums_to_zero(spark):
    got = profile_of(spark, [event("user_A", 1, 1, "2024-01-01", "page_view", "Home", "g", "o", None, None)])
    assert got["user_A"].total_engagement_sec == Decimal("0.00")


def test_spans_active_days_and_recency(spark):
    rows = [event("user_A", 1, 1, "2024-01-01", "click", "Home", "g", "o", None, 1),
            event("user_A", 2, 2, "2024-01-08", "click", "Home", "g", "o", None, 1),
            event("user_B", 3, 1, "2024-01-10", "click", "Home", "g", "o", None, 1)]
    a = profile_of(spark, rows)["user_A"]
    assert (a.days_since_first_visit, a.active_days, a.days_since_last_visit) == (7, 2, 2)


def test_null_session_counts_as_bounce_but_not_as_session(spark):
    got = profile_of(spark, [event("user_A", None, 1, "2024-01-01", "page_view", "Home", "g", "o", None, 1)])
    a = got["user_A"]
    assert (a.total_sessions, a.visitor_type, a.bounce_sessions) == (0, "Returning", 1)
    assert a.avg_revenue_per_session is None and a.bounce_rate is None


def test_bounce_rate_can_exceed_one(spark):
    rows = [event("user_A", 1, 1, "2024-01-01", "page_view", "Home", "g", "o", None, 1),
            event("user_A", None, 1, "2024-01-01", "page_view", "Home", "g", "o", None, 1)]
    assert profile_of(spark, rows)["user_A"].bounce_rate == Decimal("2.0000")


def test_null_competes_in_mode_but_not_in_non_null_variant(spark):
    rows = [dict(event("user_A", 1, 1, "2024-01-01", "click", "Home", "g", "o", None, 1),
                 device_category=d) for d in (None, None, "b")]
    rows += [dict(event("user_B", 1, 1, "2024-01-01", "click", "Home", "g", "o", None, 1),
                  device_category=d) for d in ("b", "a", None)]
    ev = curated(spark, rows)
    prof = {r.user_pseudo_id: r.preferred_device for r in dim_visitor_profile(ev).collect()}
    assert prof == {"user_A": None, "user_B": "a"}
    non_null = {r.user_pseudo_id: r.value for r in most_frequent_non_null(ev).collect()
                if r.attribute == "device_category"}
    assert non_null == {"user_A": "b", "user_B": "a"}


def test_first_touch_is_one_whole_row_whatever_the_order(spark):
    rows = [event("user_A", 1, 1, "2024-01-01", "click", "Home", "zeta", "cpc", "c1", 1),
            event("user_A", 1, 1, "2024-01-01", "click", "Home", "alpha", None, "c2", 1),
            event("user_A", 1, 1, "2024-01-01", "click", "Home", "alpha", "organic", None, 1)]
    for order in (rows, rows[::-1], rows[1:] + rows[:1]):
        a = profile_of(spark, order)["user_A"]
        assert (a.acquisition_source, a.acquisition_medium, a.acquisition_campaign) == \
            ("alpha", "organic", None)


def test_revenue_per_session_rounds_half_away_from_zero(spark):
    rows = [event("user_A", 1, 1, "2024-01-01", "purchase", "Home", "g", "o", None, 1, 2.01, "t1"),
            event("user_A", 2, 2, "2024-01-01", "click", "Home", "g", "o", None, 1)]
    assert profile_of(spark, rows)["user_A"].avg_revenue_per_session == Decimal("1.01")


def test_visitor_without_page_views(spark):
    a = profile_of(spark, [event("user_A", 1, 1, "2024-01-01", "click", "Home", "g", "o", None, 1)])["user_A"]
    assert (a.most_visited_page_title, a.bounce_sessions, a.total_pageviews) == (None, 0, 0)


def test_composed_profile_equals_fused_profile(spark, odd_dir):
    from compare import same_rows, spark_rows

    from eventmart.operators.visitor_parts import composed_visitor_profile
    from eventmart.plans import jobs
    ev = jobs.events(spark, odd_dir)
    same_rows(spark_rows(composed_visitor_profile(ev)), spark_rows(dim_visitor_profile(ev)))


def test_profile_does_not_depend_on_partitioning(spark):
    from compare import same_rows, spark_rows
    ev = curated(spark, THREE_VISITORS * 3)
    same_rows(spark_rows(dim_visitor_profile(ev.repartition(7))),
              spark_rows(dim_visitor_profile(ev.coalesce(1))))


def test_profile_plan_scans_events_once_and_runs_no_python(spark, small_dir):
    import re

    from eventmart.plans import jobs
    plan = jobs.dim_visitor_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("ArrowEvalPython|BatchEvalPython|MapInPandas", plan)
    # Event scans: one full and one event_date-only per export; two registry scans.
    assert len(re.findall(r"FileScan parquet", plan)) <= 6
    assert "SortMergeJoin" not in plan
