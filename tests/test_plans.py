"""Physical plans of the lazy jobs: no cross products, Python only where intended."""

import inspect
import re

import pytest

from eventmart.operators import visitor_profile
from eventmart.plans import jobs

# Jobs that write, train or iterate run eagerly and are checked elsewhere.
EAGER = {"page_value", "frequent_paths", "audience_counts", "conform_visitor_profile", "run_into_chosen_targets", "restate_marts_after_updates", "create_marts", "refresh_all_marts", "quarantine_invalid_events", "identity_stitching",
         "visitor_segments", "conversion_propensity", "raw_schema_drift"}
# Jobs that attach a one-row aggregate (latest day, total, population median).
ONE_ROW_ATTACH = {"return_curve", "dim_visitor_profile", "visitor_journey", "tracking_alerts", "heavy_visitors_top",
                  "automated_traffic_detection", "check_visitor_type", "check_profile_flags",
                  "check_journey_dates", "check_derived_metrics", "check_acquisition",
                  "conform_visitor_profile", "reconcile_mart_totals", "check_mart_unique_keys"}

LAZY = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in EAGER
              and list(inspect.signature(fn).parameters) == ["spark", "source_dir"])


@pytest.mark.parametrize("name", LAZY)
def test_plan_has_no_cross_product_and_no_python(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    # At most the one join that attaches a one-row aggregate.
    assert plan.count("BroadcastNestedLoopJoin") <= (1 if name in ONE_ROW_ATTACH else 0)
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


def test_attribute_periods_are_aggregated_without_a_sort(spark, small_dir):
    """Sorting every second of every visitor once more took a third of a task's memory."""
    plan = jobs.visitor_attribute_history(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    per_period = [line for line in plan.splitlines() if "Aggregate(key" in line and "_period" in line]
    assert per_period and not any("SortAggregate" in line for line in per_period)


def test_profile_of_stored_events_counts_values_without_session_measures(spark, small_dir):
    """There are many more values than sessions, so measures beside each value took most of a task's memory."""
    ev = jobs.events(spark, small_dir)
    built = jobs._marts(ev)["dim_visitor_profile"]
    plan = built._jdf.queryExecution().executedPlan().toString()
    assert plan.count("functions=[partial_count(1)]") == 2
    assert sorted(map(str, built.collect())) == sorted(map(str, visitor_profile.wide_visitor_profile(ev).collect()))
