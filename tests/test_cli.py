"""The command line lists every job of (spark, source_dir) and runs the pipeline into chosen targets."""

import pytest

from eventmart.__main__ import available_jobs, main


def test_cli_lists_jobs_with_their_purpose(capsys):
    found = available_jobs()
    assert {"dim_visitor_profile", "flatten_events", "page_transitions", "refresh_all_marts"} <= set(found)
    main(["--list"])
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(found)
    assert any(line.startswith("dim_visitor_profile: ") and len(line) > 30 for line in out)


@pytest.fixture
def settings_restored(spark):
    names = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_pipeline_runs_into_named_targets(spark, small_dir, tmp_path, settings_restored):
    exports = ["--streams", f"{small_dir}/data_streams.parquet"]
    for kind in ("web", "app"):
        folder = tmp_path / "landing" / kind
        spark.read.parquet(f"{small_dir}/raw_{kind}_events.parquet").write.parquet(str(folder))
        exports += [f"--{kind}", str(folder)]
    rows = sum(spark.read.parquet(str(tmp_path / "landing" / kind)).count() for kind in ("web", "app"))
    curated = str(tmp_path / "curated")

    main(["flatten", *exports, "--curated", curated, "--database", "cli_batch"])
    assert spark.table("cli_batch.curated_events").count() == rows
    main(["refresh", "--curated", curated, "--marts", str(tmp_path / "marts"), "--database", "cli_batch"])
    main(["arrivals", *exports, "--target", str(tmp_path / "arrived"), "--checkpoint", str(tmp_path / "seen"),
          "--database", "cli_arrivals"])
    assert spark.table("cli_arrivals.curated_events").count() == rows
    for mart in ("dim_users", "dim_sessions", "fact_daily_events", "fact_page_performance", "dim_visitor_profile"):
        batch = spark.table(f"cli_batch.{mart}").count()
        assert batch == spark.table(f"cli_arrivals.{mart}").count() > 0
