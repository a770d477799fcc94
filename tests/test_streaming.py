"""Streaming jobs over export files landing in two waves."""

import os
import random
import re

from compare import same_rows, spark_rows
from pyspark.sql import functions as F
from rows import param, raw_app, raw_web

from eventmart.operators.flatten import curated_events
from eventmart.plans import pipeline
from eventmart.sources.exports import read_data_streams
from eventmart.streaming import aggregates, checkouts, ingest


def _row(i, day="20250301", visitor="v1", session=100, name="page_view", page="/a"):
    return dict(event_date=day, event_timestamp=1740787200_000000 + i * 1_000_000, event_name=name,
                event_params=[param("session_id", None, session), param("page_location", page)],
                user_pseudo_id=visitor, stream_id="web", platform="WEB",
                event_bundle_sequence_id=i, event_server_timestamp_offset=0)


FIRST = [_row(1), _row(2, page="/b"), _row(3, visitor="v2", session=200)]
# The second wave repeats a row of the first (a re-delivery) and brings a
# late row dated on an earlier day.
SECOND = [_row(2, page="/b"), _row(4, day="20250228", visitor="v3", session=300, name="scroll")]


class Landing:
    def __init__(self, spark, root):
        self.spark = spark
        self.web = os.path.join(root, "web")
        self.app = os.path.join(root, "app")
        self.streams = os.path.join(root, "streams")
        spark.createDataFrame([("web", "Web", "WEB", "site", "session_id", "UTC")],
                              "stream_id string, stream_name string, platform string, site_or_app string, "
                              "session_param_key string, time_zone string").write.parquet(self.streams)
        raw_app(spark, []).write.parquet(os.path.join(self.app, "empty"))
        self.waves = 0

    def land(self, rows):
        raw_web(self.spark, rows).coalesce(1).write.parquet(os.path.join(self.web, f"wave-{self.waves}"))
        self.waves += 1


def _batch_events(spark, landing, rows):
    return curated_events(raw_web(spark, rows), raw_app(spark, []), read_data_streams(spark, landing.streams))


def test_ingest_equals_batch_flatten_and_reruns_add_nothing(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    curated, ckpt = str(tmp_path / "curated"), str(tmp_path / "ckpt")
    run = lambda: ingest.ingest_new_export_files(spark, landing.web, landing.app, landing.streams, curated, ckpt)
    landing.land(FIRST)
    run()
    assert ingest.read_ingested(spark, curated).count() == 3
    landing.land(SECOND)
    run()
    run()
    same_rows(spark_rows(ingest.read_ingested(spark, curated)),
              spark_rows(_batch_events(spark, landing, FIRST + SECOND)))


def test_stream_dedupe_emits_each_distinct_row_once(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    out, ckpt = str(tmp_path / "dedupe"), str(tmp_path / "ckpt")
    run = lambda: aggregates.maintain_deduplicated_events(spark, landing.web, landing.app, landing.streams,
                                                          out, ckpt)
    landing.land(FIRST)
    run()
    landing.land(SECOND)
    run()
    same_rows(spark_rows(ingest.read_ingested(spark, out)),
              spark_rows(_batch_events(spark, landing, FIRST + SECOND[1:])))


def test_stream_dedupe_shuffles_flattened_rows(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.land(FIRST)
    rows = aggregates.dedupe_stream(spark, landing.web, landing.app, landing.streams)
    query = (rows.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    shuffled = re.findall(r"Exchange hashpartitioning\(_source.*\n(.*)", query._jsq.explainInternal(False))
    assert len(shuffled) == 2 and all(" AS page_title#" in line for line in shuffled)


def test_daily_counts_and_session_totals_update_with_late_rows(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    counts, totals = str(tmp_path / "counts"), str(tmp_path / "totals")
    landing.land(FIRST)
    for _ in range(2):
        aggregates.maintain_daily_event_counts(spark, landing.web, landing.app, landing.streams, counts,
                                               str(tmp_path / "c1"))
        aggregates.maintain_session_totals(spark, landing.web, landing.app, landing.streams, totals,
                                           str(tmp_path / "c2"))
        if landing.waves == 1:
            landing.land(SECOND)
    got = {(str(r.event_date), r.event_name): r.events
           for r in aggregates.read_daily_event_counts(spark, counts).collect()}
    assert got == {("2025-03-01", "page_view"): 4, ("2025-02-28", "scroll"): 1}
    sessions = {(r.user_pseudo_id, r.session_id): r.events
                for r in aggregates.read_session_totals(spark, totals).collect()}
    assert sessions == {("v1", 100): 3, ("v2", 200): 1, ("v3", 300): 1}


def test_marts_on_arrival_equal_batch_refresh_and_idle_runs_publish_nothing(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    work, ckpt = str(tmp_path / "work"), str(tmp_path / "ckpt")
    run = lambda: ingest.refresh_marts_on_arrival(spark, landing.web, landing.app, landing.streams,
                                                  work, "arrival_test", ckpt)
    landing.land(FIRST)
    run()
    landing.land(SECOND)
    run()
    published = {t: spark.sql(f"DESCRIBE TABLE EXTENDED arrival_test.{t}").filter(
        "col_name = 'Location'").first()[1] for t in pipeline.MART_NAMES}
    run()
    again = {t: spark.sql(f"DESCRIBE TABLE EXTENDED arrival_test.{t}").filter(
        "col_name = 'Location'").first()[1] for t in pipeline.MART_NAMES}
    assert again == published
    streamed = {r.mart: r.rows for r in pipeline.mart_row_counts(spark, "arrival_test").collect()}
    batch = pipeline.refresh_all_marts(spark, _batch_events(spark, landing, FIRST + SECOND),
                                       "arrival_batch", str(tmp_path / "batch"))
    assert streamed == {r.mart: r.rows for r in batch.collect()}
    same_rows(spark_rows(spark.table("arrival_test.dim_visitor_profile")),
              spark_rows(spark.table("arrival_batch.dim_visitor_profile")))
    assert spark.table("arrival_test.dim_users").filter(F.col("user_pseudo_id") == "v3").count() == 1


def test_old_files_are_read_too(spark, tmp_path):
    """A file stamped weeks before the newest one, as when files are moved into place."""
    import os
    import time

    from eventmart.streaming.sources import web_stream

    landing = Landing(spark, tmp_path)
    landing.land([_row(1)])
    root = landing.web
    seen = lambda: spark.read.parquet(str(tmp_path / "out")).count()

    def run():
        (web_stream(spark, str(root)).select("event_name").writeStream.format("parquet")
         .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True)
         .start(str(tmp_path / "out")).awaitTermination())

    run()
    before = {os.path.join(d, f) for d, _, names in os.walk(root) for f in names}
    landing.land([_row(2), _row(3)])
    old = time.time() - 40 * 86400
    for d, _, names in os.walk(root):
        for f in names:
            if os.path.join(d, f) not in before:
                os.utime(os.path.join(d, f), (old, old))
    run()
    assert seen() == 3


def test_abandoned_checkouts_under_any_order_of_arrival(spark, tmp_path):
    """Made-up moves of few visitors arrive shuffled in four waves; after each, the list equals one worked out from all rows so far."""
    rng, start, landing = random.Random(4), 1_740_787_200_000_000, Landing(spark, str(tmp_path))
    rows = [dict(event_timestamp=start + rng.randrange(0, 5 * 3600) * 1_000_000 + rng.choice([0, 1]), event_name=name,
                 user_pseudo_id=rng.choice(["v1", "v2", "v3", None]), user_id=rng.choice([None, "a", "b"]))
            for name in ("begin_checkout", "purchase", "page_view") for _ in range(60 if name == "begin_checkout" else 12)]
    rows += [dict(rows[0], event_name="purchase", event_timestamp=rows[0]["event_timestamp"] + checkouts.PATIENCE)]
    rng.shuffle(rows)
    seen, folder = [], str(tmp_path / "list")
    for wave in range(4):
        seen += rows[wave::4]
        landing.land(rows[wave::4])
        checkouts.watch_checkouts(spark, landing.web, landing.app, folder, str(tmp_path / "ckpt"))
        end, expected = max(r["event_timestamp"] for r in seen) - checkouts.PATIENCE, {}
        for r in seen:
            key = r["user_pseudo_id"], r["event_timestamp"]
            bought = any(p["event_name"] == "purchase" and p["user_pseudo_id"] == key[0]
                         and 0 <= p["event_timestamp"] - key[1] <= checkouts.PATIENCE for p in seen)
            if r["event_name"] == "begin_checkout" and key[0] and key[1] <= end and not bought:
                expected[key] = max(expected.get(key, ""), r["user_id"] or "")
        found = checkouts.abandoned_checkouts(spark, folder).select("user_pseudo_id", F.unix_micros("checkout_at"), "user_id")
        assert {(r[0], r[1]): r[2] or "" for r in found.collect()} == expected
        assert found.count() == len(expected) > 0
