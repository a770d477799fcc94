import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from eventmart.llm.pivot_clusters import cluster_vectors, with_inertia


def by_digest():
    return F.sha2(F.concat(F.lit("seed:"), F.col("vec_id").cast("string")), 256)


def plain_k_means(rows, dimensions, clusters, rounds):
    """The same clustering in whole numbers of Python."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda row: (hashlib.sha256(f"seed:{row[0]}".encode()).hexdigest(), row[1])
    centroids = [v for _, v in sorted((r for r in kept if r[0] is not None), key=order)[:clusters]]
    apart = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))

    def assign():
        return [min((apart(v, c), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        nearest = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(kept, nearest, strict=True) if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, c, d) for (i, _), (d, c) in zip(kept, assign(), strict=True)], centroids


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")


@pytest.mark.parametrize("spread", [0.01, 1.0, 900.0])
def test_matches_plain_k_means(spark, spread):
    rng = random.Random(spread)
    centres = [[rng.randint(-3, 3) * 0.5 for _ in range(5)] for _ in range(4)]
    rows = [(i, [float(int((x + spread * rng.gauss(0, 1)) * 64) / 64) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(5, rows[5][1])] * 3 + [(1000, None), (1001, []), (1002, [1.0] * 4), (1003, [1.0] * 4 + [None]),
                                     (1004, [math.nan] + [1.0] * 4), (1005, [math.inf] + [1.0] * 4), (None, [0.5] * 5)]
    assigned, centroids = cluster_vectors(vectors_of(spark, rows), "vec_id", "embedding", by_digest(), dimensions=5, clusters=4, rounds=6)
    expected, expected_centroids = plain_k_means(rows, 5, 4, 6)
    by_id = lambda found: sorted(map(tuple, found), key=lambda r: (r[0] is None, r))
    assert by_id(assigned.collect()) == by_id(expected)
    assert centroids.tolist() == expected_centroids


def test_ties_go_to_the_smaller_number(spark):
    rows = [(i, [float(i % 3 - 1)]) for i in range(30)]
    assigned, centroids = cluster_vectors(vectors_of(spark, rows), "vec_id", "embedding", F.col("vec_id"), dimensions=1, clusters=3, rounds=0)
    assert centroids.tolist() == [[-1024], [0], [1024]]
    between, _ = cluster_vectors(vectors_of(spark, [(0, [-1.0]), (1, [1.0]), (2, [0.0])]), "vec_id", "embedding", F.col("vec_id"),
                                 dimensions=1, clusters=2, rounds=0)
    assert {r.vec_id: r["cluster"] for r in between.collect()} == {0: 0, 1: 1, 2: 0}


def test_few_and_no_vectors(spark):
    one = with_inertia(*cluster_vectors(vectors_of(spark, [(7, [1.5])]), "vec_id", "embedding", by_digest(), dimensions=1)).collect()
    assert [tuple(r) for r in one] == [(7, 0, 0, 0, 0, hashlib.sha256(b"1536").hexdigest())]
    for rows in ([], [(1, None), (2, [1e30])]):
        assert with_inertia(*cluster_vectors(vectors_of(spark, rows), "vec_id", "embedding", by_digest(), dimensions=1)).count() == 0


def test_inertia_adds_up(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(50)]
    found = with_inertia(*cluster_vectors(vectors_of(spark, rows), "vec_id", "embedding", by_digest(), dimensions=2, clusters=3)).collect()
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(o.distance for o in found if o["cluster"] == r["cluster"])
