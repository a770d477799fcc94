"""Erasure of made-up persons with several browsers."""

import datetime as dt

from rows import curated

from eventmart.operators.erased import read_erased, without_erased
from eventmart.plans.erasure import erase_persons
from eventmart.sources.exports import read_curated
from eventmart.sources.sinks import write_curated

D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def test_persons_are_erased_across_browsers(spark, tmp_path):
    path, erased, marts = (str(tmp_path / name) for name in ("curated", "erased", "marts"))
    rows = [("a", "u7", D1), ("a", None, D1), ("a", "u1", D2), ("b", "u1", None), ("b", None, D2), (None, "u7", D2),
            ("c", "u2", D2), ("c", "u2", D2), ("d", None, D3), (None, None, D3)]
    ev = curated(spark, [dict(user_pseudo_id=v, user_id=u, event_date=d, event_name="page_view") for v, u, d in rows])
    write_curated(ev, path)
    untouched = {p: p.stat().st_mtime_ns for p in (tmp_path / "curated").rglob("event_date=2025-03-03/*")}
    requests = spark.createDataFrame([("u7",), (None,), ("nobody",)], "user_id string")
    counts = erase_persons(spark, requests, path, erased, "erased_test", marts)
    assert {tuple(r) for r in counts.collect()} == {(D1, 2, 0), (D2, 5, 2), (None, 1, 0), (D3, 2, 2)}
    left = sorted(((r.user_pseudo_id or "", r.event_date) for r in read_curated(spark, path).collect()))
    assert left == [("", D3), ("c", D2), ("c", D2), ("d", D3)]
    assert {r.user_pseudo_id for r in spark.table("erased_test.dim_users").collect()} == {"c", "d", None}
    assert untouched == {p: p.stat().st_mtime_ns for p in (tmp_path / "curated").rglob("event_date=2025-03-03/*")}
    # Once more erases nothing, and the same events flattened again stay out.
    again = erase_persons(spark, requests, path, erased, "erased_test", marts)
    assert {(r.events_before, r.events_after) for r in again.collect()} == {(2, 2)}
    assert without_erased(ev, read_erased(spark, erased)).count() == 4


def test_events_without_a_user_id_skip_its_lookup(spark):
    """Most events have no user id, so only the others are joined by it."""
    ev = curated(spark, [dict(user_pseudo_id=v, user_id=u) for v, u in (("a", None), ("b", "u1"), ("c", "u2"), (None, "u1"), (None, None))])
    kept = without_erased(ev, spark.createDataFrame([("user_id", "u1"), ("user_pseudo_id", "a")], "kind string, id string"))
    assert [(r.user_pseudo_id, r.user_id) for r in kept.sort("user_pseudo_id").collect()] == [(None, None), ("c", "u2")]
    assert "isnull(user_id" in kept._jdf.queryExecution().optimizedPlan().toString()
