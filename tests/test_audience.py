"""Visitors of any selection, counted from the stored summary."""

from pyspark.sql import functions as F

from eventmart.operators.audience import count_visitors, store_summary
from eventmart.plans import jobs


def test_any_selection_equals_the_events(spark, small_dir, tmp_path):
    ev = jobs.events(spark, small_dir).filter("user_pseudo_id IS NOT NULL AND event_date IS NOT NULL").cache()
    summary = store_summary(ev, str(tmp_path / "audience"))
    for where in ("event_date BETWEEN '2025-03-05' AND '2025-03-21'", "geo_country IS NULL", "device_category = 'mobile' AND day(event_date) % 3 = 0",
                  "event_date = '1999-01-01'"):
        found = count_visitors(summary.filter(where)).collect()
        assert [r.visitors for r in found] == [ev.filter(where).select("user_pseudo_id").distinct().count()] or not found
    by_day = {r.event_date: r.visitors for r in count_visitors(summary, "event_date").collect()}
    assert by_day == {r.event_date: r.n for r in ev.groupBy("event_date").agg(F.count_distinct("user_pseudo_id").alias("n")).collect()}
    ev.unpersist()
