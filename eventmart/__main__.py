"""Run one job from the command line and store its result as Parquet.

    python -m eventmart dim_visitor_profile /data/exports /lake/out/profile
    python -m eventmart --list

Three commands run the pipeline into chosen targets (``--help`` after each
lists its arguments):

    python -m eventmart flatten    # export files -> curated folder and its table
    python -m eventmart refresh    # curated folder -> the five published marts
    python -m eventmart arrivals   # newly landed files -> curated data and marts

Their tables outlive the command only in a session with a lasting catalog, such
as ``--conf spark.sql.catalogImplementation=hive`` at submit time.

A job reads the source folder (``raw_web_events.parquet``,
``raw_app_events.parquet``, ``data_streams.parquet`` and, where needed,
``curated_prior.parquet``) and its result replaces the output folder.
Shuffle partitions, split size and adaptive-execution targets are sized
from the source folder's bytes unless given at submit time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from eventmart.plans import jobs, pipeline
from eventmart.plans.runtime import apply_unset, input_bytes, scale_settings
from eventmart.sources.exports import read_curated
from eventmart.streaming.ingest import refresh_marts_on_arrival

EXPORTS = {"web": "folder of the web export files", "app": "folder of the app export files",
           "streams": "registry of the export streams"}
DATABASE = {"database": "database that holds the tables; created if absent"}
TARGET_ARGUMENTS = {
    "flatten": {**EXPORTS, "curated": "folder the curated events replace", **DATABASE},
    "refresh": {"curated": "folder of the curated events", "marts": "folder for the marts' files", **DATABASE},
    "arrivals": {**EXPORTS, "target": "folder for curated data and the marts' files",
                 "checkpoint": "folder that remembers which files were processed", **DATABASE},
}


def available_jobs() -> dict:
    """Every job of ``eventmart.plans.jobs`` taking (spark, source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
            out[name] = fn
    return out


def run_into_targets(command: str, argv: list[str]) -> None:
    """Run one step of the pipeline with its source, folders and database as arguments."""
    parser = argparse.ArgumentParser(prog=f"eventmart {command}")
    for name, purpose in TARGET_ARGUMENTS[command].items():
        parser.add_argument(f"--{name}", required=True, help=purpose)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eventmart-{command}").getOrCreate()
    sources = [args.curated] if command == "refresh" else [args.web, args.app]
    apply_unset(spark, scale_settings(sum(input_bytes(spark, path) for path in sources)))
    if command == "flatten":
        pipeline.flatten_raw_to_curated(spark, args.web, args.app, args.streams, args.curated)
        pipeline.register_datasets(spark, args.database, args.curated)
    elif command == "refresh":
        pipeline.refresh_all_marts(spark, read_curated(spark, args.curated), args.database, args.marts).show(truncate=False)
    else:
        refresh_marts_on_arrival(spark, args.web, args.app, args.streams, args.target, args.database, args.checkpoint)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in TARGET_ARGUMENTS:
        run_into_targets(argv[0], argv[1:])
        return
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="eventmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", choices=sorted(found), help="job to run")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("output", nargs="?", help="folder the result replaces")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return
    if not (args.source_dir and args.output):
        parser.error("job, source_dir and output are required")
    spark = SparkSession.builder.appName(f"eventmart-{args.job}").getOrCreate()
    apply_unset(spark, scale_settings(input_bytes(spark, args.source_dir)))
    found[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
