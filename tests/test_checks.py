"""Table checks are silent on a correct profile and catch planted faults."""

from decimal import Decimal

from pyspark.sql import functions as F
from test_visitor_profile import THREE_VISITORS

from rows import curated

from eventmart.operators import checks
from eventmart.operators.visitor_profile import dim_visitor_profile


def _profile(spark):
    ev = curated(spark, THREE_VISITORS)
    return ev, dim_visitor_profile(ev)


def _damage(profile, visitor, **changes):
    out = profile
    for col, value in changes.items():
        out = out.withColumn(col, F.when(F.col("user_pseudo_id") == visitor, F.lit(value).cast(
            dict(profile.dtypes)[col])).otherwise(F.col(col)))
    return out


def _rules(df):
    return {(r.user_pseudo_id, r.rule) for r in df.collect()}


def test_checks_are_silent_on_a_correct_profile(spark):
    ev, prof = _profile(spark)
    for check in (checks.check_visitor_type, checks.check_profile_flags,
                  checks.check_journey_dates, checks.check_derived_metrics):
        assert check(prof).count() == 0
    assert checks.check_acquisition(prof, ev).count() == 0
    assert checks.conform_violations(prof).count() == 0


def test_checks_catch_planted_faults(spark):
    ev, prof = _profile(spark)
    bad = _damage(prof, "user_A", visitor_type="Returning", is_high_value=1, has_converted=3,
                  active_days=0, bounce_sessions=5, acquisition_source="bing")
    bad = _damage(bad, "user_B", visitor_type=None, first_seen_date="2024-02-01",
                  avg_pages_per_session=Decimal("9.99"), bounce_rate=Decimal("0.5000"))
    assert _rules(checks.check_visitor_type(bad)) == {("user_A", "visitor_type"), ("user_B", "visitor_type")}
    assert _rules(checks.check_profile_flags(bad)) == {("user_A", "is_high_value"), ("user_A", "has_converted")}
    assert _rules(checks.check_journey_dates(bad)) == {("user_A", "active_days"), ("user_B", "date_order")}
    assert _rules(checks.check_derived_metrics(bad)) == {
        ("user_A", "bounces"), ("user_A", "bounce_ratio"), ("user_B", "pages_ratio"), ("user_B", "bounce_ratio")}
    assert _rules(checks.check_acquisition(bad, ev)) == {("user_A", "acquisition"), ("user_B", "acquisition")}


def test_mart_totals_reconcile_on_odd_rows(spark, odd_dir):
    import math

    from eventmart.plans import jobs
    values = {}
    for r in jobs.reconcile_mart_totals(spark, odd_dir).collect():
        values.setdefault(r.measure, []).append(r.value)
    assert set(values) == {"revenue", "events"} and len(values["revenue"]) == 4 and len(values["events"]) == 4
    for measure, vals in values.items():
        assert all(math.isclose(v, vals[0], rel_tol=1e-9, abs_tol=1e-6) for v in vals), (measure, vals)
