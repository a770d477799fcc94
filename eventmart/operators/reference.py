"""Reference SQL for the queries, in DuckDB's dialect.

Each ``<name>.sql`` file beside the operators states what the query of that
name returns, written independently of the Spark code, over relations named
like the source tables (``raw_web_events``, ``raw_app_events``,
``data_streams``, ``curated_prior``). Files may read ``curated_events``,
which ``curated_events.sql`` defines as the flatten job's rows. Tests run the
SQL in DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def available(folder: str | Path | None = None) -> list[str]:
    """Names of the queries that have reference SQL (in this folder or ``folder``)."""
    where = Path(folder) if folder else _HERE
    return sorted(p.stem for p in where.glob("*.sql") if p.stem != "curated_events")


def curated_events_sql(web: str = "raw_web_events", app: str = "raw_app_events") -> str:
    """DuckDB SQL of the curated events of two raw relations."""
    return (_HERE / "curated_events.sql").read_text().format(web=web, app=app)


def _body(name: str, folder: Path | None = None) -> str:
    return ((folder or _HERE) / f"{name}.sql").read_text().strip().rstrip(";")


# Queries whose curated events come from other raw relations than the tables.
_DISTINCT_RAW = ("(SELECT DISTINCT * FROM raw_web_events)", "(SELECT DISTINCT * FROM raw_app_events)")
_RAW_RELATIONS = {
    "dedupe_raw_events": _DISTINCT_RAW,
    "stream_dedupe_events": _DISTINCT_RAW,
}


def reference_sql(name: str, folder: str | Path | None = None) -> str:
    """Complete DuckDB statement of the query ``name``, read from ``<name>.sql``
    in this folder or in ``folder``."""
    body = _body(name, Path(folder) if folder else None)
    web, app = _RAW_RELATIONS.get(name, ("raw_web_events", "raw_app_events"))
    return f"WITH curated_events AS (\n{curated_events_sql(web, app)}\n)\nSELECT * FROM (\n{body}\n) AS q"
