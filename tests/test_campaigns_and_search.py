"""Attribution, site search, tracking alerts and restated marts on rows worked out by hand."""

import datetime as dt

import pytest
from rows import curated, param, raw_app, raw_web

from eventmart.operators import alerts, attribution, site_search
from eventmart.plans import jobs, pipeline
from eventmart.sources.schemas import DATA_STREAMS_SCHEMA

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _event(day, visitor="v", session=None, source=None, revenue=None, transaction=None):
    return dict(user_pseudo_id=visitor, session_id=session, event_timestamp=START + dt.timedelta(days=day),
                traffic_source=source, purchase_revenue_usd=revenue, transaction_id=transaction)


def test_revenue_goes_to_the_sessions_of_thirty_days(spark):
    rows = [_event(0, session=1, source="too early"),
            _event(10, session=2, source="mail"), _event(20, session=3, source="ads"),
            _event(30, session=4, source="ads"), _event(31, session=4, source="ads", revenue=90.0, transaction="t"),
            _event(32, session=4, source="mail", revenue=90.0, transaction="t"),
            _event(33, session=5, source="later"),
            _event(5, visitor="w", source="direct", revenue=7.0, transaction="t")]
    got = {r.traffic_source: (r.first_touch_usd, r.last_touch_usd, round(r.linear_usd, 9))
           for r in attribution.channel_attribution(curated(spark, rows)).collect()}
    assert got == {"mail": (90.0, 0.0, 30.0), "ads": (0.0, 90.0, 60.0), "direct": (7.0, 7.0, 7.0)}


def test_stopped_and_surging_events_are_reported(spark):
    first = dt.date(2025, 3, 1)
    counts = {day: 12 for day in range(35)} | {29: 0, 30: 30, 31: 6, 32: 24}
    rows = [dict(stream_id="s", event_name="e", event_date=first + dt.timedelta(days=day))
            for day, n in counts.items() for _ in range(n)]
    rows += [dict(stream_id="s", event_name="rare", event_date=first + dt.timedelta(days=day)) for day in range(30)]
    got = {((r.event_date - first).days, r.event_name, r.events, r.expected, r.change)
           for r in alerts.tracking_alerts(curated(spark, rows)).collect()}
    assert got == {(29, "e", 0, 12.0, "low"), (30, "e", 30, 12.0, "high")}


def test_search_terms_and_purchases_after_them(spark):
    def search(term, micros, visitor="v", session=1):
        return dict(stream_id="s", event_name="view_search_results", event_timestamp=micros, user_pseudo_id=visitor,
                    event_params=[param("search_term", term), param("session_id", int_value=session)])

    def purchase(micros, session):
        return dict(stream_id="s", event_name="purchase", event_timestamp=micros, user_pseudo_id="v",
                    event_params=[param("session_id", int_value=session)],
                    ecommerce={"total_item_quantity": 1, "purchase_revenue_in_usd": 5.0, "transaction_id": "t"})

    web = raw_web(spark, [search(" Red  Shoes", 10), search("red shoes ", 20), search("red shoes", 30, session=2),
                          search("red shoes", 5, visitor=None), search("café", 16, session=1), search("  ", 1),
                          search(None, 1), purchase(15, 1), purchase(29, 2)])
    streams = spark.createDataFrame([], DATA_STREAMS_SCHEMA)
    got = {tuple(r) for r in site_search.site_search_terms(web, raw_app(spark, []), streams).collect()}
    assert got == {("red shoes", 4, 1, 2, 1), ("café", 1, 1, 1, 0)}


def test_corrected_event_moves_to_its_new_day(spark, tmp_path):
    def event(micros, date, upload, revenue=None):
        return dict(stream_id="s", event_name="purchase", event_timestamp=micros, user_pseudo_id="v", event_date=date,
                    event_bundle_sequence_id=1, event_server_timestamp_offset=upload, platform="WEB",
                    ecommerce={"total_item_quantity": 1, "purchase_revenue_in_usd": revenue, "transaction_id": "t"})

    web = raw_web(spark, [event(1, None, 1, 5.0), event(2, "20250302", 5, 3.0)])
    updates = raw_web(spark, [event(1, "20250301", 2, 6.0), event(2, "20250302", 4, 9.0), event(3, "20250302", 1, 1.0)])
    streams = spark.createDataFrame([], DATA_STREAMS_SCHEMA)
    restated = pipeline.restate_marts(spark, web, raw_app(spark, []), updates, streams, str(tmp_path / "curated"),
                                      "restated_by_hand", str(tmp_path / "marts"))
    assert {tuple(r) for r in restated.collect()} == {
        (None, 1, 0, 5.0, 0.0), (dt.date(2025, 3, 1), 0, 1, 0.0, 6.0), (dt.date(2025, 3, 2), 1, 2, 3.0, 4.0)}
    assert spark.table("restated_by_hand.dim_users").first().total_revenue_usd == pytest.approx(10.0)


def test_each_export_is_published_apart(spark, small_dir):
    for _ in range(2):
        rows = {(r.run, r.dataset): r.rows for r in jobs.run_into_chosen_targets(spark, small_dir).collect()}
        for run in ("web", "app"):
            assert rows[run, "curated"] == spark.read.parquet(f"{small_dir}/raw_{run}_events.parquet").count()
            assert rows[run, "dim_users"] == spark.table(f"{run}_analytics.dim_users").count() > 0
    assert len(rows) == 12
