"""Writing curated data and publishing marts, on small built tables."""

import datetime as dt
import os

import pytest
from compare import same_rows, spark_rows
from pyspark.sql import functions as F
from rows import curated, raw_web

from eventmart.operators.flatten import event_versions, latest_uploads
from eventmart.plans import pipeline
from eventmart.sources.exports import WEB_UPDATES, load_exports, read_curated, read_web_exports, table_path
from eventmart.sources.sinks import latest_versions, replace_curated_days, upsert_curated_events, write_curated


def _ev(spark, days, tag, visitor="v1"):
    return curated(spark, [dict(event_date=d, event_name=tag, user_pseudo_id=visitor, session_id=1,
                                event_timestamp=dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc),
                                stream_id="s", platform="WEB") for d in days])


D1, D2, D3 = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 3)


def _by_day(df):
    return {(r.event_date, r.event_name) for r in df.select("event_date", "event_name").collect()}


def test_full_rewrite_drops_days_the_new_data_lacks(spark, tmp_path):
    path = str(tmp_path / "curated")
    write_curated(_ev(spark, [D1, D2], "old"), path)
    write_curated(_ev(spark, [D2, None], "new"), path)
    assert _by_day(read_curated(spark, path)) == {(D2, "new"), (None, "new")}


def test_day_replacement_keeps_other_days(spark, tmp_path):
    path = str(tmp_path / "curated")
    write_curated(_ev(spark, [D1, D2, None], "old"), path)
    replace_curated_days(_ev(spark, [D2, D3, None], "new"), path)
    got = {(r.event_date, r.event_name) for r in read_curated(spark, path).collect()}
    assert got == {(D1, "old"), (D2, "new"), (D3, "new"), (None, "new")}


def test_writing_days_moves_no_row_between_tasks(spark, tmp_path):
    """Two tasks that hold rows of one day write a file each; setting up the writers leaves the session as it was."""
    limit = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_curated(_ev(spark, [D1] * 4, "view").repartition(2), str(tmp_path / "curated"))
    assert len(list(tmp_path.glob(f"curated/event_date={D1}/*.parquet"))) == 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == limit


def _uploads(spark, rows):
    """Uploads (name, microsecond, date, upload offset, revenue) of one made-up visitor as curated events."""
    return event_versions(raw_web(spark, [dict(
        event_name=name, event_timestamp=1_740_830_400_000_000 + micros, event_date=date, event_server_timestamp_offset=offset,
        user_pseudo_id="v", ecommerce=dict(total_item_quantity=1, purchase_revenue_in_usd=revenue, transaction_id="t"))
        for name, micros, date, offset, revenue in rows]), None)


def test_upsert_keeps_the_latest_upload_on_its_own_day(spark, tmp_path):
    path = tmp_path / "curated"
    write_curated(_uploads(spark, [("a", 0, "20250301", 5, 1.0), ("a", 1, "20250301", 5, 2.0), ("b", 0, "bad", 5, 3.0),
                                   ("c", 0, "20250302", 5, 4.0), ("d", 0, "20250303", 5, 5.0)]), str(path))
    files = {p: p.stat().st_mtime_ns for p in path.rglob("event_date=2025-03-03/*")}
    updates = _uploads(spark, [("a", 1, "20250301", 7, 20.0), ("a", 1, "20250301", 6, 21.0), ("b", 0, "20250301", 9, 3.0),
                               ("c", 0, "20250302", 4, 40.0), ("d", 0, "20250303", 5, 5.0), ("new", 0, "20250304", 1, 6.0)])
    expected = [(D1, "a", 1.0), (D1, "a", 20.0), (D1, "b", 3.0), (D2, "c", 4.0), (D3, "d", 5.0), (dt.date(2025, 3, 4), "new", 6.0)]
    for run, days in (("first", {D1, None, dt.date(2025, 3, 4)}), ("again", set())):
        changed = upsert_curated_events(spark, updates, str(path), str(tmp_path / run))
        assert {r.event_date for r in changed.collect()} == days - {None}
        assert sorted((r.event_date, r.event_name, r.purchase_revenue_usd) for r in read_curated(spark, str(path)).collect()) == expected
    assert files == {p: p.stat().st_mtime_ns for p in path.rglob("event_date=2025-03-03/*")}


def test_upsert_lists_apart_the_events_that_leave(spark, tmp_path):
    """Only replaced events and outdated updates are looked up among all events, not every update."""
    path, staging = str(tmp_path / "curated"), str(tmp_path / "staging")
    write_curated(_uploads(spark, [("a", 0, "20250301", 5, 1.0), ("b", 0, "20250301", 5, 2.0)]), path)
    upsert_curated_events(spark, _uploads(spark, [("a", 0, "20250302", 6, 1.0), ("b", 0, "20250301", 4, 3.0), ("c", 0, "20250301", 1, 4.0)]),
                          path, staging)
    decided = spark.read.parquet(f"{staging}/decided")
    assert [r.event_name for r in decided.filter("_changed = 1 AND _new = 0").collect()] == ["a"]
    assert [r.event_name for r in decided.filter("_changed = 0 AND _new = 1").collect()] == ["b"]
    assert _by_day(read_curated(spark, path)) == {(D2, "a"), (D1, "b"), (D1, "c")}


def test_upsert_of_given_updates(spark, medium_dir, tmp_path):
    """Uploads of the sample end as one row per event."""
    ex, path = load_exports(spark, medium_dir), str(tmp_path / "curated")
    updates = read_web_exports(spark, table_path(medium_dir, WEB_UPDATES))
    write_curated(event_versions(latest_uploads(ex.web), ex.streams), path)
    upsert_curated_events(spark, event_versions(updates, ex.streams), path, str(tmp_path / "staging"))
    everything = latest_uploads(ex.web.unionByName(updates))
    same_rows(spark_rows(read_curated(spark, path).groupBy("event_date").count()),
              spark_rows(event_versions(everything, ex.streams).groupBy("event_date").count()))


def test_failed_refresh_leaves_published_marts_readable(spark, tmp_path):
    root = str(tmp_path / "marts")
    good = _ev(spark, [D1, D2], "page_view")
    counts = {r.mart: r.rows for r in pipeline.refresh_all_marts(spark, good, "pub_test", root).collect()}
    assert counts["dim_users"] == 1 and counts["dim_sessions"] == 1
    before = {t: spark.table(f"pub_test.{t}").collect() for t in pipeline.MART_NAMES}

    broken = _ev(spark, [D1], "page_view").withColumn(
        "session_id", F.when(F.lit(True), F.raise_error(F.lit("made-up failure for the test"))).cast("bigint"))
    with pytest.raises(Exception, match="made-up failure"):
        pipeline.refresh_all_marts(spark, broken, "pub_test", root)
    after = {t: spark.table(f"pub_test.{t}").collect() for t in pipeline.MART_NAMES}
    assert after == before


def test_refresh_replaces_every_row_and_diverts_unfit_profile_rows(spark, tmp_path):
    root = str(tmp_path / "marts")
    pipeline.refresh_all_marts(spark, _ev(spark, [D1, D2, D3], "page_view", "first"), "pub_swap", root)
    second = _ev(spark, [D1], "click", "second").unionByName(_ev(spark, [D1], "click", None))
    counts = {r.mart: r.rows for r in pipeline.refresh_all_marts(spark, second, "pub_swap", root).collect()}
    users = {r.user_pseudo_id for r in spark.table("pub_swap.dim_users").collect()}
    assert users == {"second", None}
    profile = {r.user_pseudo_id for r in spark.table("pub_swap.dim_visitor_profile").collect()}
    assert profile == {"second"} and counts["dim_visitor_profile"] == 1
    rejects = spark.table(f"pub_swap.{pipeline.PROFILE_REJECTS}").collect()
    assert [(r.user_pseudo_id, r.total_events) for r in rejects] == [(None, 1)]
    assert dict(spark.table("pub_swap.dim_visitor_profile").dtypes)["total_revenue_usd"] == "decimal(12,2)"


def test_registration_discovers_partitions_added_later(spark, tmp_path):
    path = str(tmp_path / "curated")
    _ev(spark, [D1], "a").write.partitionBy("event_date").parquet(path)
    pipeline.register_datasets(spark, "reg_test", path)
    assert spark.table("reg_test.curated_events").count() == 1
    _ev(spark, [D2, None], "b").write.mode("append").partitionBy("event_date").parquet(path)
    pipeline.register_datasets(spark, "reg_test", path)
    got = {r.event_date: r.rows for r in pipeline.partition_counts(spark, "reg_test.curated_events").collect()}
    assert got == {D1: 1, D2: 1, None: 1}


def test_create_marts_saves_tables_with_declared_profile_types(spark, tmp_path):
    counts = {r.mart: r.rows for r in pipeline.create_marts(
        spark, _ev(spark, [D1], "page_view"), "first_load", str(tmp_path / "first_load")).collect()}
    assert counts == {"dim_users": 1, "dim_sessions": 1, "fact_daily_events": 1,
                      "fact_page_performance": 1, "dim_visitor_profile": 1}
    assert dict(spark.table("first_load.dim_visitor_profile").dtypes)["has_converted"] == "smallint"
    assert os.path.isdir(str(tmp_path / "first_load"))


def test_quarantine_diverts_failing_rows_and_curates_the_rest(spark, tmp_path, odd_dir):
    import re

    import pandas as pd

    from eventmart.sources.exports import APP_EXPORTS, DATA_STREAMS, WEB_EXPORTS, table_path
    q = str(tmp_path / "quarantine")
    c = str(tmp_path / "curated")
    failing = pipeline.quarantine_and_curate(
        spark, table_path(odd_dir, WEB_EXPORTS), table_path(odd_dir, APP_EXPORTS),
        table_path(odd_dir, DATA_STREAMS), q, c)

    def real_day(s):
        if s is None or not re.fullmatch(r"[0-9]{8}", s):
            return False
        try:
            dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
            return True
        except ValueError:
            return False

    passing = bad_dates = missing = 0
    for t in (WEB_EXPORTS, APP_EXPORTS):
        pdf = pd.read_parquet(table_path(odd_dir, t), columns=["event_date", "user_pseudo_id"])
        ok_day = pdf.event_date.map(lambda s: real_day(s if isinstance(s, str) else None))
        has_visitor = pdf.user_pseudo_id.notna()
        passing += int((ok_day & has_visitor).sum())
        bad_dates += int((~ok_day).sum())
        missing += int((~has_visitor).sum())
    assert read_curated(spark, c).count() == passing
    reasons = {r.reason: r.n for r in failing.groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert reasons == {"bad_event_date": bad_dates, "missing_visitor": missing}


def test_scale_settings_grow_with_input_and_respect_given_keys(spark):
    from eventmart.plans.runtime import apply_unset, scale_settings
    assert int(scale_settings(10 * 1024 * 1024)["spark.sql.shuffle.partitions"]) == 8
    assert int(scale_settings(100 * 1024 ** 4)["spark.sql.shuffle.partitions"]) > 100_000
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    try:
        # The test session was built with shuffle partitions given, so only the other key applies.
        applied = apply_unset(spark, {"spark.sql.shuffle.partitions": "999", key: "128m"})
        assert applied == {key: "128m"}
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        spark.conf.set(key, before)


def test_registration_follows_its_folder(spark, tmp_path):
    """A table registered again for another folder shows that folder's rows."""
    one, other = str(tmp_path / "one"), str(tmp_path / "other")
    write_curated(_ev(spark, [D1, D2, D3], "click"), one)
    write_curated(_ev(spark, [D2], "scroll"), other)
    for path, rows in ((one, 3), (other, 1), (one, 3), (f"{one}/", 3)):
        pipeline.register_datasets(spark, "moving", path, location=str(tmp_path / "db"))
        assert spark.table("moving.curated_events").count() == rows


def test_latest_upload_of_each_event_wins(spark):
    """Two events of one second both stay; of two uploads of one event, the later one."""
    from rows import raw_web

    from eventmart.operators.flatten import latest_uploads

    event = {"stream_id": "s", "user_pseudo_id": None, "event_name": "click", "event_bundle_sequence_id": 1}
    rows = [(1_000_001, 5, "early"), (1_000_001, 9, "late"), (1_000_002, 1, "other"), (1_000_002, None, "unknown")]
    raw = raw_web(spark, [{**event, "event_timestamp": t, "event_server_timestamp_offset": o, "user_id": u} for t, o, u in rows])
    assert {r.user_id for r in latest_uploads(raw).collect()} == {"late", "other"}


def test_latest_versions_of_flattened_events_are_those_of_the_export(spark, medium_dir):
    ex = load_exports(spark, medium_dir)
    columns = ["stream_id", "user_pseudo_id", "event_micros", "event_name", "event_bundle", "upload_offset", "purchase_revenue_usd", "event_date"]
    same_rows(spark_rows(latest_versions(event_versions(ex.web, ex.streams)).select(*columns)),
              spark_rows(event_versions(latest_uploads(ex.web), ex.streams).select(*columns)))
