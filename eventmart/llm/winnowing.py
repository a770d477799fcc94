"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed by a rolling hash. Of each
``WINDOW`` consecutive hashes the smallest is kept, the rightmost of equal ones,
together with its position. Two texts that share a passage of at least
``GRAM + WINDOW - 1`` characters therefore share a kept hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.hashing import mix

GRAM, WINDOW = 16, 24
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.uint64(0xFFFFFFFF)
PRINT = "struct<hashes: array<int>, positions: array<int>>"


def rolling_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash of each ``size`` consecutive codes, put together from those of half the size."""
    block, width = codes, 1
    total, covered = None, 0
    while True:
        if size & width:
            if total is None:
                total = block
            else:
                shift = np.uint64(pow(_BASE, width, 1 << 64))
                n = len(total) - width
                total = total[:n] * shift + block[covered:covered + n]
            covered += width
        if covered == size:
            return mix(total)
        shift = np.uint64(pow(_BASE, width, 1 << 64))
        block = block[:-width] * shift + block[width:]
        width *= 2


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions; a text shorter than ``gram`` has the hash of all of it."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    hashes = rolling_hashes(mix(codes + np.uint64(1)), min(gram, len(codes)))
    # Hash first, then the position from the right: the smallest is the rightmost of equal hashes.
    least = (hashes & ~_PLACES) | (_PLACES - np.arange(len(hashes), dtype=np.uint64))
    window, width = min(window, len(hashes)), 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    return (kept >> np.uint64(32)).astype(np.uint32).view(np.int32), (_PLACES - (kept & _PLACES)).astype(np.int32)


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(p) for p in parts])))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))


def fingerprint_texts(df: DataFrame, columns: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``df`` and, for each text column in ``columns``, its fingerprint.

    ``columns`` maps text columns to the names of the results, which have
    ``hashes`` and ``positions`` of a whole text in order. Null counts as
    empty; an empty text has no hashes. No rows give no rows.
    """
    texts, names = list(columns), list(columns.values())

    def run(batches):
        for batch in batches:
            prints = []
            for column in batch.columns[len(keep):]:
                hashes, positions = zip(*[winnow(t.as_py()) for t in column], strict=True)
                prints.append(pa.StructArray.from_arrays([_lists(hashes), _lists(positions)], ["hashes", "positions"]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *prints], names=[*keep, *names])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema]
    return df.select(*keep, *texts).mapInArrow(run, ", ".join([*fields, *[f"`{n}` {PRINT}" for n in names]]))


def likeness(one: Column, other: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1; 1 for two empty ones."""
    one, other = F.array_distinct(one["hashes"]), F.array_distinct(other["hashes"])
    total = F.size(one) + F.size(other)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(one, other)) / total)


def as_string(fingerprint: Column) -> Column:
    """The hashes of a fingerprint as text, in order."""
    return F.array_join(fingerprint["hashes"].cast("array<string>"), " ")


def compare_versions(texts: DataFrame) -> DataFrame:
    """How like a text is its edited version and another text.

    ``texts`` has doc_id, text, edited_text and next_text. Returns doc_id, the
    fingerprints of the first two as strings, the length of the text, the
    digest of the edited one, and both likenesses.
    """
    marked = texts.select("doc_id", "text", "edited_text", "next_text",
                          F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"))
    prints = fingerprint_texts(marked, {"text": "own", "edited_text": "edited", "next_text": "next"},
                               ["doc_id", "n_chars", "edited_sha256"])
    return prints.select("doc_id", "n_chars", "edited_sha256", as_string(F.col("own")).alias("fingerprint"),
                         as_string(F.col("edited")).alias("edited_fingerprint"),
                         likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                         likeness(F.col("own"), F.col("next")).alias("near_next"))
