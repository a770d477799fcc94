"""Operators without reference SQL, checked against brute-force Python."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from rows import curated

from eventmart.operators import activity, identity, paths
from eventmart.plans import jobs


def _ts(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def _views(spec):
    out = []
    for visitor, session, t, page in spec:
        out.append(dict(user_pseudo_id=visitor, session_id=session, event_timestamp=_ts(t),
                        page_location=page, event_name="page_view", event_date=dt.date(2024, 1, 1)))
    return out


def _transitions_brute(rows):
    by_session = defaultdict(list)
    for r in rows:
        if (r["event_name"] == "page_view" and r["user_pseudo_id"] is not None
                and r["session_id"] is not None and r["event_timestamp"] is not None
                and r["page_location"] is not None):
            by_session[(r["user_pseudo_id"], r["session_id"])].append(
                (r["event_timestamp"], r["page_location"]))
    c = Counter()
    for seq in by_session.values():
        seq.sort()
        for (_, a), (_, b) in zip(seq, seq[1:]):
            c[(a, b)] += 1
    return c


def test_page_transitions_match_brute_force_across_many_partitions(spark):
    # One long session spread over many range partitions, ties in time,
    # a page repeated, copies, and rows that must be ignored.
    spec = [("v1", 1, i // 3, f"p{(i * 7) % 5}") for i in range(300)]
    spec += [("v2", 1, 5, "b"), ("v2", 1, 5, "a"), ("v2", 1, 6, "a"), ("v2", 1, 6, "a")]
    spec += [("v3", 2, 1, "x")]
    rows = _views(spec) + [dict(user_pseudo_id=None, session_id=1, event_timestamp=_ts(1),
                                page_location="n", event_name="page_view"),
                           dict(user_pseudo_id="v1", session_id=1, event_timestamp=_ts(1),
                                page_location="c", event_name="click")]
    expected = _transitions_brute(rows)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        got = {(r.from_page, r.to_page): r.transitions
               for r in paths.page_transitions(curated(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == dict(expected)


def test_rolling_actives_match_brute_force(spark):
    rows = []
    days = [1, 2, 3, 9, 10, 30, 31, 45, 60]
    for v in range(12):
        for d in days:
            if (v * 5 + d) % 4 != 0:
                rows.append(dict(user_pseudo_id=f"v{v}", event_date=dt.date(2024, 1, 1) + dt.timedelta(d),
                                 event_name="x"))
    rows.append(dict(user_pseudo_id=None, event_date=dt.date(2024, 1, 2), event_name="x"))
    got = {r.event_date: (r.dau, r.wau, r.mau)
           for r in activity.rolling_active_visitors(curated(spark, rows)).collect()}
    active = defaultdict(set)
    for r in rows:
        if r["user_pseudo_id"] is not None:
            active[r["event_date"]].add(r["user_pseudo_id"])
    expected = {}
    for d in active:
        def window(n):
            return len(set().union(*[active.get(d - dt.timedelta(k), set()) for k in range(n)]))
        expected[d] = (len(active[d]), window(7), window(28))
    assert got == expected


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = defaultdict(list)
    for v, u in edges:
        by_user[u].append(v)
    for vs in by_user.values():
        for v in vs[1:]:
            a, b = find(vs[0]), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_stitching_matches_union_find_on_chains(spark):
    # A chain v5-u1-v4-u2-v3-u3-v2-u4-v1 needs several rounds; v9 never signs in.
    pairs = [("v5", "u1"), ("v4", "u1"), ("v4", "u2"), ("v3", "u2"), ("v3", "u3"),
             ("v2", "u3"), ("v2", "u4"), ("v1", "u4"), ("v7", "u9"), ("v8", "u9"),
             ("v9", None), (None, "u1")]
    web = spark.createDataFrame(pairs[:6], "user_pseudo_id string, user_id string")
    app = spark.createDataFrame(pairs[6:], "user_pseudo_id string, user_id string")
    got = {r.user_pseudo_id: (r.person_id, r.ids) for r in identity.connected_persons(web, app).collect()}
    edges = [(v, u) for v, u in pairs if v and u]
    nodes = {v for v, _ in pairs if v}
    assert got == _components(edges, nodes)


def test_identity_stitching_on_odd_rows(spark, odd_dir):
    got = {r.user_pseudo_id: (r.person_id, r.ids) for r in jobs.identity_stitching(spark, odd_dir).collect()}
    frames = [pd.read_parquet(f"{odd_dir}/{t}.parquet", columns=["user_pseudo_id", "user_id"])
              for t in ("raw_web_events", "raw_app_events")]
    both = pd.concat(frames)
    nodes = set(both.user_pseudo_id.dropna())
    edges = set(map(tuple, both.dropna().values.tolist()))
    assert got == _components(edges, nodes)


@pytest.fixture(scope="module")
def medium_events(spark, medium_dir):
    return jobs.events(spark, medium_dir).cache()


def _within(estimate, exact, rel=0.05):
    return abs(estimate - exact) <= rel * exact


def _arrow_leaves(t, prefix=""):
    import pyarrow as pa
    out = {}
    if pa.types.is_struct(t):
        for f in t:
            out.update(_arrow_leaves(f.type, f"{prefix}.{f.name}" if prefix else f.name))
    elif pa.types.is_list(t):
        out.update(_arrow_leaves(t.value_type, f"{prefix}[]"))
    else:
        names = {"string": "string", "large_string": "string", "int64": "bigint", "double": "double",
                 "bool": "boolean"}
        out[prefix] = names[str(t)]
    return out


def test_schema_drift_lists_every_leaf_of_both_exports(spark, odd_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq
    leaves = {}
    for name in ("raw_web_events", "raw_app_events"):
        schema = pq.read_schema(f"{odd_dir}/{name}.parquet")
        leaves[name] = _arrow_leaves(pa.struct(list(schema)))
    paths = set(leaves["raw_web_events"]) | set(leaves["raw_app_events"])
    expected = {(p, leaves["raw_web_events"].get(p), leaves["raw_app_events"].get(p)) for p in paths}
    got = {tuple(r) for r in jobs.raw_schema_drift(spark, odd_dir).collect()}
    assert got == expected
    assert ("event_params[].value.int_value", "bigint", "bigint") in got
    assert ("device.browser", "string", None) in got
