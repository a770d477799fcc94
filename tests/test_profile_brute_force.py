"""The visitor profile against one worked out visitor by visitor in plain Python."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from compare import same_rows, spark_rows

from eventmart.operators import checks
from eventmart.operators.visitor_profile import PREFERENCE_COLUMNS, PROFILE_COLUMNS, profile_columns
from eventmart.plans import jobs

PARTS = ["visitor_journey", "visitor_commerce", "visitor_navigation", "visitor_preferences", "visitor_acquisition"]


def rounded(value, digits):
    return None if value is None else float(Decimal(value).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


def null_last(value):
    return value is None, value


def profile_of(rows, latest):
    """Profile columns of one visitor's events."""
    views = [r for r in rows if r.event_name == "page_view"]
    money = lambda some: sum((Decimal(repr(r.purchase_revenue_usd or 0.0)) for r in some), Decimal(0))
    sessions = defaultdict(list)
    for r in rows:
        sessions[r.session_id].append(r)
    bounces = sum(sum(r.event_name == "page_view" for r in s) == 1 and money(s) == 0 for s in sessions.values())
    n = len(set(sessions) - {None})
    each = lambda total, digits: rounded(Decimal(total) / n, digits) if n else None
    days = {r.event_date for r in rows} - {None}
    first, last = min(days, default=None), max(days, default=None)
    seconds = Decimal(sum(r.engagement_time_msec or 0 for r in rows)) / 1000
    numbers = [r.ga_session_number for r in rows if r.ga_session_number is not None]
    touch = min(rows, key=lambda r: [null_last(v) for v in (r.event_date, r.traffic_source, r.traffic_medium, r.traffic_campaign)])
    paid = [r for r in rows if (r.purchase_revenue_usd or 0) > 0]
    found = {
        "user_pseudo_id": rows[0].user_pseudo_id, "first_seen_date": first, "last_seen_date": last, "total_sessions": n,
        "total_events": len(rows), "days_since_first_visit": (last - first).days if days else None,
        "days_since_last_visit": (latest - last).days if days else None, "active_days": len(days),
        "visitor_type": "New" if n == 1 else "Returning", "has_converted": int(bool(paid)), "is_high_value": int(money(rows) > 0),
        "total_revenue_usd": rounded(money(rows), 2), "total_transactions": len({r.transaction_id for r in paid} - {None}),
        "avg_revenue_per_session": each(money(rows), 2), "total_pageviews": len(views),
        "unique_pages_visited": len({r.page_location for r in views} - {None}), "avg_pages_per_session": each(len(views), 2),
        "bounce_sessions": bounces, "bounce_rate": each(bounces, 4), "total_engagement_sec": rounded(seconds, 2),
        "avg_engagement_sec_per_session": each(seconds, 2),
        "avg_session_number": rounded(Decimal(sum(numbers)) / len(numbers), 2) if numbers else None,
        "acquisition_source": touch.traffic_source, "acquisition_medium": touch.traffic_medium, "acquisition_campaign": touch.traffic_campaign,
    }
    for name, column in PREFERENCE_COLUMNS:
        counts = Counter(r[column] for r in (views if column == "page_title" else rows))
        found[name] = min(counts, key=lambda v: (-counts[v], null_last(v)), default=None)
    return found


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    rows, visitors = jobs.events(spark, odd_dir).collect(), defaultdict(list)
    for row in rows:
        visitors[row.user_pseudo_id].append(row)
    latest = max(r.event_date for r in rows if r.event_date)
    return [profile_of(own, latest) for own in visitors.values()]


@pytest.mark.parametrize("name", ["dim_visitor_profile", *PARTS])
def test_matches_plain_python(spark, odd_dir, expected, name):
    found = getattr(jobs, name)(spark, odd_dir)
    same_rows(spark_rows(found), [tuple(row[c] for c in found.columns) for row in expected])


def test_profile_is_stored_in_two_parts(spark, odd_dir, expected):
    reported = jobs.conform_visitor_profile(spark, odd_dir).collect()
    rejects = spark.table("analytics_conformed.dim_visitor_profile_rejects")
    kept = spark.table("analytics_conformed.dim_visitor_profile")
    assert {r.user_pseudo_id for r in rejects.collect()} == {r.user_pseudo_id for r in reported}
    assert rejects.count() + kept.count() == len(expected) and None not in {r.user_pseudo_id for r in kept.collect()}
    assert kept.columns == PROFILE_COLUMNS and dict(kept.dtypes)["total_events"] == "int"


def test_counts_beyond_their_type_are_reported(spark):
    """A visitor with three billion events breaks one limit and stops nothing."""
    counts = ["total_sessions", "active_days", "has_converted", "total_transactions", "total_pageviews", "unique_pages_visited",
              "bounce_sessions", "engagement_msec", "session_number_sum", "session_number_rows"]
    visitors = spark.sql(f"""
        SELECT 'v' AS user_pseudo_id, date'2024-01-01' AS first_seen_date, date'2024-01-02' AS last_seen_date,
            date'2024-01-03' AS latest_event_date, 3000000000 AS total_events, 0.0BD AS revenue,
            {", ".join(f"1L AS {c}" for c in counts)}, {", ".join(f"'x' AS {c}" for c, _ in PREFERENCE_COLUMNS)},
            named_struct('traffic_source', 'a', 'traffic_medium', 'b', 'traffic_campaign', 'c') AS acquisition""")
    assert [tuple(r) for r in checks.conform_violations(profile_columns(visitors)).collect()] == [("v", "total_events")]
