"""The marts over a few events, with results worked out by hand."""

import datetime as dt
from collections import Counter

import pytest
from rows import curated, day

from eventmart.operators import checks, visitor_profile
from eventmart.operators.paths import page_transitions
from eventmart.plans import pipeline

D1, D2 = day("2025-03-01"), day("2025-03-02")


@pytest.fixture(scope="module")
def events(spark):
    """Visitor a: two sessions, one purchase and its refund. Visitor b: one event without a session."""
    view = {"event_name": "page_view", "page_location": "/x", "page_title": "X", "geo_country": "Peru"}
    a, sale = {"user_pseudo_id": "a"}, {"event_name": "purchase", "transaction_id": "t1"}
    return curated(spark, [
        {**a, **view, "event_date": D1, "session_id": 1, "engagement_time_msec": 1500},
        {**a, **view, "event_date": D1, "session_id": 1, "page_location": "/y", "engagement_time_msec": 500},
        {**a, **sale, "event_date": D2, "session_id": 2, "purchase_revenue_usd": 30.0},
        {**a, **sale, "event_date": D2, "session_id": 2, "purchase_revenue_usd": -10.0, "event_name": "refund"},
        {"user_pseudo_id": "b", **view, "event_date": D2, "geo_country": "Chile"}])


def test_revenue_beyond_its_column_is_reported(spark):
    ev = curated(spark, [{"user_pseudo_id": "rich", "event_name": "purchase", "event_date": D1, "session_id": 1,
                          "purchase_revenue_usd": 2e10, "transaction_id": "t"}])
    found = {r.column_name for r in checks.conform_violations(visitor_profile.wide_visitor_profile(ev)).collect()}
    assert "total_revenue_usd" in found


def test_acquisition_matches_visitors_without_dates(spark, odd_dir):
    ev = curated(spark, [{"user_pseudo_id": "v", "event_name": "click", "traffic_source": "mail"}])
    assert checks.check_acquisition(visitor_profile.dim_visitor_profile(ev), ev).count() == 0


@pytest.mark.parametrize("span", [1, 60, 600, 10 ** 9])
def test_transitions_match_brute_force(spark, span):
    """One long session and many short ones, with equal times."""
    start, views = dt.datetime(2025, 3, 1), []
    for k in range(900):
        session = 0 if k % 3 else k
        views.append((session, start + dt.timedelta(seconds=(k * 37) % 5000), f"/{k * k % 7}"))
    ev = curated(spark, [{"user_pseudo_id": "v", "session_id": s, "event_timestamp": t, "page_location": p,
                          "event_name": "page_view"} for s, t, p in views])
    ordered = sorted(views)
    want = Counter((a[2], b[2]) for a, b in zip(ordered, ordered[1:]) if a[0] == b[0])
    assert {(r.from_page, r.to_page): r.transitions for r in page_transitions(ev, span).collect()} == want


def test_profile_is_stored_in_declared_types(events):
    assert dict(pipeline.MART_BUILDERS["dim_visitor_profile"](events).dtypes)["total_revenue_usd"] == "decimal(12,2)"
