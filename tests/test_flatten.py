"""Flattening nested export rows."""

import datetime as dt

from rows import param, raw_app, raw_web

from eventmart.operators import flatten
from eventmart.operators.flatten import analytics_view, curated_events, flatten_events
from eventmart.sources.schemas import CURATED_COLUMNS


def _web_row(params, **kw):
    base = dict(event_date="20240101", event_timestamp=1704067200999999, event_name="page_view",
                event_params=params, user_pseudo_id="v1", stream_id="web", platform="WEB",
                event_bundle_sequence_id=1, event_server_timestamp_offset=0)
    base.update(kw)
    return base


def test_parameter_lookup_takes_first_entry_or_null(spark):
    rows = [
        _web_row(None, user_pseudo_id="null_array"),
        _web_row([], user_pseudo_id="empty_array"),
        _web_row([param("other", "x")], user_pseudo_id="missing_key"),
        _web_row([param("page_title", "first"), param("page_title", "second")], user_pseudo_id="twice"),
        _web_row([param("page_title", None, 5), param("page_title", "later")], user_pseudo_id="first_slot_null"),
    ]
    got = {r.user_pseudo_id: r.page_title for r in flatten_events(raw_web(spark, rows)).collect()}
    assert got == {"null_array": None, "empty_array": None, "missing_key": None,
                   "twice": "first", "first_slot_null": None}


def test_session_key_follows_the_stream_registry(spark):
    streams = spark.createDataFrame(
        [("app", "ga_session_id")], "stream_id string, session_param_key string")
    app = raw_app(spark, [dict(_web_row([param("ga_session_id", None, 77), param("session_id", None, 5)]),
                               stream_id="app", platform="ANDROID")])
    web = raw_web(spark, [_web_row([param("ga_session_id", None, 77), param("session_id", None, 5)])])
    got = {r.stream_id: r.session_id for r in curated_events(web, app, streams).collect()}
    # The app stream names its key; the unregistered web stream falls back to session_id.
    assert got == {"app": 77, "web": 5}
    assert flatten_events(web).first().session_id == 5


def test_dates_parse_strictly_and_times_drop_fractions(spark):
    rows = [_web_row([], event_date=d, user_pseudo_id=d or "none")
            for d in ["20240230", "2024-01-01", "00000000", None, "20240101", "202401011"]]
    got = {r.user_pseudo_id: r.event_date for r in flatten_events(raw_web(spark, rows)).collect()}
    assert got == {"20240230": None, "2024-01-01": None, "00000000": None, "none": None,
                   "20240101": dt.date(2024, 1, 1), "202401011": None}
    ts = flatten_events(raw_web(spark, rows[:1])).select("event_timestamp").first()[0]
    assert ts.replace(tzinfo=None) == dt.datetime(2024, 1, 1, 0, 0, 0) or ts.timestamp() == 1704067200


def test_fields_an_export_lacks_are_null_and_layout_is_fixed(spark):
    app = raw_app(spark, [dict(_web_row([]), device={"category": "mobile"})])
    df = flatten_events(app)
    assert df.columns == CURATED_COLUMNS
    r = df.first()
    assert (r.device_browser, r.hostname, r.device_category) == (None, None, "mobile")


def test_view_casts_session_id_to_text(spark):
    web = raw_web(spark, [_web_row([param("session_id", None, 1704067200)])])
    v = analytics_view(flatten_events(web))
    assert dict(v.dtypes)["session_id"] == "string"
    assert v.first().session_id == "1704067200"
    assert len(v.columns) == 24


def test_flatten_never_shuffles_events(spark, small_dir):
    """Events flow scan → project; the stream registry is the only input
    that is aggregated, and it reaches the events through a broadcast."""
    import re

    from eventmart.plans import jobs
    plan = jobs.flatten_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert set(keys) <= {"stream_id"}


def test_session_key_override_reads_another_parameter(spark):
    web = raw_web(spark, [_web_row([param("sid", None, 42)])])
    assert flatten_events(web).first().session_id is None
    assert flatten_events(web, session_key="sid").first().session_id == 42


def test_only_rows_with_copies_are_compared(spark, tmp_path, monkeypatch):
    """Rows that differ only in where a NULL stands share a digest; they aren't copies."""
    rows = [(1, "a", None), (1, None, "a"), (2, "b", "c"), (2, "b", "c"), (2, "b", "c"), (3, None, None), (4, "d", "e")]
    raw = spark.createDataFrame(rows, "id int, one string, other string")
    key = lambda r: str(tuple(r))
    assert sorted(flatten.dedupe_raw_events(raw, str(tmp_path / "few")).collect(), key=key) == sorted(set(rows), key=key)
    assert spark.read.parquet(str(tmp_path / "few")).count() == 2
    monkeypatch.setattr(flatten, "MOST_REPEATED", 1)
    assert sorted(flatten.dedupe_raw_events(raw, str(tmp_path / "many")).collect(), key=key) == sorted(set(rows), key=key)
