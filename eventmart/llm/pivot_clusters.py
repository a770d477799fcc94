"""k-means over whole numbers, with distances to fixed pivots that spare most comparisons.

The distance of every vector to a few pivots is computed once and stored with
it. In each round, the distances of a centroid to the same pivots bound how near
it can be to a vector: by the triangle inequality not nearer than the two
distances to any pivot differ. Only centroids that may be nearest by that bound
are compared in full, in whole numbers. All results are exact, so they don't
depend on how rows are partitioned or on the order of sums.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tables import stored

CLUSTERS, ROUNDS, SCALE = 8, 10, 1024
# Rounding of the stored distances, which are roots of whole numbers below 2**62.
SLACK = 1e-5


def largest_component(dimensions: int) -> int:
    """Components below this keep every squared distance within 62 bits."""
    return int(((1 << 62) / dimensions) ** 0.5) // 2


def whole_vectors(values: pa.ListArray, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors among ``values``, and their components times ``scale``, rounded down."""
    right = np.asarray(values.value_lengths().fill_null(-1)) == dimensions
    usable = values.filter(pa.array(right)).flatten().cast(pa.float64()).fill_null(np.nan)
    scaled = np.floor(np.asarray(usable).reshape(-1, dimensions) * scale)
    finite = (np.abs(scaled) < largest_component(dimensions)).all(axis=1)
    return np.flatnonzero(right)[finite], scaled[finite].astype(np.int64)


def squared_distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to ``to``: one vector, or one for each."""
    apart = vectors - to
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, from_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid, the smallest of equally near ones, and its squared distance."""
    bound = np.zeros((len(vectors), len(centroids)))
    for k, pivot in enumerate(pivots):
        np.maximum(bound, np.abs(from_pivots[:, k, None] - np.sqrt(squared_distances(centroids, pivot))), out=bound)
    cluster = bound.argmin(axis=1)
    first, distance = cluster.copy(), squared_distances(vectors, centroids[cluster])
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, number] <= np.sqrt(distance) + SLACK) & (first != number))
        other = squared_distances(vectors[rows], centroid)
        nearer = (other < distance[rows]) | (other == distance[rows]) & (number < cluster[rows])
        cluster[rows[nearer]], distance[rows[nearer]] = number, other[nearer]
    return cluster, distance


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def first_centroids(vectors: DataFrame, order: Column, clusters: int) -> np.ndarray:
    """The vectors that come first by ``order``; equal ones by their components, null last."""
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([row.vector for row in first], np.int64)


def cluster_vectors(df: DataFrame, key: str, vector: str, order: Column, dimensions: int = 64, clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to clusters: a table (``key``, cluster, distance) and the final centroids.

    Vectors count in whole steps of 1/``scale``. Those that are null, of another
    length or hold a null, a non-finite value or one too large for exact
    distances are left out. The centroids start as the ``clusters`` vectors
    that come first by ``order``, an expression over ``key``. Each round
    assigns every vector and moves each centroid to the mean, rounded down; one
    without vectors stays. Repeated rows each count; an empty table gives an
    empty one and no centroids. The driver holds only centroids and one sum for
    each cluster and component.
    """
    type_of_key = df.schema[key].dataType.simpleString()

    def quantise(batches):
        for batch in batches:
            rows, whole = whole_vectors(batch.column(1), dimensions, scale)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), _lists(whole)], names=[key, "vector"])

    whole = df.select(key, F.col(vector).cast("array<double>")).mapInArrow(quantise, f"`{key}` {type_of_key}, vector array<bigint>")
    centroids = pivots = first_centroids(whole, order, clusters)
    if not len(centroids):
        return whole.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    def measure(batches):
        for batch in batches:
            found = _matrix(batch.column(1), dimensions)
            distances = np.sqrt(np.stack([squared_distances(found, p) for p in pivots], axis=1))
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(distances)], names=[key, "vector", "from_pivots"])

    table = stored(whole.mapInArrow(measure, f"`{key}` {type_of_key}, vector array<bigint>, from_pivots array<double>"), "pivot-table")
    for _ in range(rounds):
        centroids = _moved(table, centroids, pivots)

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(_matrix(batch.column(1), dimensions), _matrix(batch.column(2), len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=[key, "cluster", "distance"])

    return stored(table.mapInArrow(assign, f"`{key}` {type_of_key}, cluster int, distance bigint"), "clusters"), centroids


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down."""
    clusters, dimensions = centroids.shape

    def add_up(batches):
        # One row for each cluster and component leaves a task; the last component counts vectors.
        sums = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), dimensions)
            cluster, _ = nearest(vectors, _matrix(batch.column(1), len(pivots)), centroids, pivots)
            for number in range(clusters):
                own = vectors[cluster == number]
                sums[number] += np.append(own.sum(axis=0), len(own))
        number, component = np.indices(sums.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (number, component, sums)], names=["cluster", "component", "total"])

    totals = (table.select("vector", "from_pivots").mapInArrow(add_up, "cluster int, component int, total bigint")
              .groupBy("cluster", "component").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
    total = {(row["cluster"], row.component): int(row.total) for row in totals}
    return np.array([[total[c, d] // total[c, dimensions] for d in range(dimensions)] if total.get((c, dimensions)) else centroids[c]
                     for c in range(clusters)], np.int64)


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assigned vectors with the sum of distances in their cluster and in all, and a digest of their centroid."""
    spark = assigned.sparkSession
    digests = [(c, hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()) for c, centroid in enumerate(centroids)]
    # One row for each cluster.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    inertia = {row["cluster"]: row.cluster_inertia for row in sums}
    rows = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in digests]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(*assigned.columns, "cluster_inertia", "inertia", "centroid_sha256")
