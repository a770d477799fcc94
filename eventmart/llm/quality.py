"""Quality classifier: regularised quadratic discriminant analysis.

Each text is described by a few statistics of its characters, words and lines,
transformed so that they spread evenly. For both classes the mean and
covariance of the labelled texts are learned. Covariances are shrunk towards
their common one and towards a multiple of the identity, so that rare classes
and flat statistics don't spoil them. The score is the probability of a good
text: the difference of two normal log densities, whose Mahalanobis distances
come from Cholesky factors worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOLED, ROUND = 0.2, 0.02
_KINDS = np.full(256, 8)
for _kind, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                  " \t\r\v\f", "\n", ".,;:'-", "!?", "|<>{}[]=_/\\")):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[128:] = 0  # letters with accents and other scripts
_BY_KIND = np.eye(9)[_KINDS]
STATISTICS = 13


def statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "replace")
    lower, upper, digit, space, line, stop, loud, frame, symbol = (
        np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BY_KIND)
    words = data.split()
    lines = data.split(b"\n")
    n, w = len(data) + 1, len(words) + 1
    share = lambda part, whole: np.log((part + 0.5) / (whole + 1))
    return np.array([
        np.log(w), share(upper, lower + upper), share(digit, n), share(stop, w), share(loud, w), share(frame, w),
        share(symbol, w), np.log(n / w), share(len(set(words)), w), share(len(lines) - len(set(lines)), len(lines)),
        share(len(lines), w), share(max(map(len, words), default=0), n), share(space, n)])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every row of ``docs`` (doc_id, text)."""
    def run(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            flat = pa.array(np.concatenate(rows))
            ends = pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, flat)],
                                             names=["doc_id", "statistics"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, statistics array<double>")


@dataclass
class Discriminant:
    """For each class (0, 1): log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        if not len(self.offsets):
            return np.full(len(x), 0.5)
        density = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for o, m, f in zip(self.offsets, self.means, self.factors, strict=True)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray]]:
    """Count and sum of products of (1, statistics) for each class, added up on the executors."""
    size = STATISTICS + 1

    def add(batches):
        total = np.zeros((2, size, size))
        for batch in batches:
            x = np.asarray(batch.column(0).flatten()).reshape(-1, STATISTICS)
            x = np.column_stack((np.ones(len(x)), x))
            label = np.asarray(batch.column(1))
            for k in (0, 1):
                own = x[label == k]
                total[k] += own.T @ own
        yield pa.record_batch({"label": pa.array([0, 1], pa.int32()), "products": [t.ravel() for t in total]})

    rows = labelled.select("statistics", "label").mapInArrow(add, "label int, products array<double>")
    places = rows.select("label", F.posexplode("products").alias("place", "value"))
    sums = np.zeros((2, size * size))
    for row in places.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        sums[row["label"], row["place"]] = row["value"]
    return sums.reshape(2, size, size)


def train(labelled: DataFrame) -> Discriminant:
    """Learn from rows (statistics, label), label 0 or 1; rows with any other label don't count.

    Only sums of products reach the driver. If a class has no rows, every score is 0.5.
    """
    sums = _moments(labelled.filter("label in (0, 1) and statistics is not null").withColumn("label", F.col("label").cast("int")))
    n = sums[:, 0, 0]
    if not n.all():
        return Discriminant(np.zeros(0), np.zeros(0), np.zeros(0))
    means = sums[:, 0, 1:] / n[:, None]
    spread = sums[:, 1:, 1:] / n[:, None, None] - means[:, :, None] * means[:, None, :]
    common = np.tensordot(n / n.sum(), spread, 1)
    offsets, factors = [], []
    for k in (0, 1):
        own = (1 - POOLED) * spread[k] + POOLED * common
        own = (1 - ROUND) * own + ROUND * np.diag(np.diag(common) + 1e-3)
        lower = np.linalg.cholesky(own)
        offsets.append(np.log(n[k] / n.sum()) - np.log(np.diag(lower)).sum())
        factors.append(np.linalg.inv(lower))
    return Discriminant(np.array(offsets), means, np.array(factors))


def score(described: DataFrame, model: Discriminant) -> DataFrame:
    """doc_id, score and predicted class of every row (doc_id, statistics)."""
    def run(batches):
        for batch in batches:
            p = model.scores(np.asarray(batch.column(1).flatten()).reshape(-1, STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p), pa.array((p >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", "statistics").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
