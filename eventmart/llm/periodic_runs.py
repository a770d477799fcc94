"""Find stretches of a text that repeat the same words over and over.

A run is a stretch of at least ``MIN_WORDS`` words that repeats its first
``period`` words at least ``MIN_REPEATS`` times and that no neighbouring word
continues. Every word of a run therefore occurs ``MIN_REPEATS`` times or more
around it. Words that are rarer than that within a segment can't be in a run and
split it; the parts are counted again until no word is too rare. The segments
that remain, few in ordinary text, are compared with themselves at every lag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.hashing import mix

MIN_WORDS, MIN_REPEATS = 6, 4
# Rounds of splitting. The scan is exact for any segment, so a text that still splits after them costs time only.
MAX_ROUNDS = 100
OUTPUT_BYTES = 8 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(words: list[bytes]) -> np.ndarray:
    """The same number for equal words, from 0."""
    first: dict[bytes, int] = {}
    return np.fromiter((first.setdefault(w, len(first)) for w in words), np.int64, len(words))


def frequent_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that may hold runs: no word in them is rarer than a run's words are."""
    place, segment = np.arange(len(words)), np.zeros(len(words), np.int64)
    stable = []
    for _ in range(MAX_ROUNDS):
        if not len(place):
            break
        _, kind, count = np.unique(segment * len(words) + words[place], return_inverse=True, return_counts=True)
        frequent = count[kind] >= MIN_REPEATS
        splits = np.zeros(segment[-1] + 1, bool)
        splits[segment[~frequent]] = True
        unchanged = ~splits[segment]
        stable += _stretches(place[unchanged], segment[unchanged])
        place, segment = place[frequent & ~unchanged], segment[frequent & ~unchanged]
        parts = [(a, b) for a, b in _stretches(place, segment) if b - a >= MIN_WORDS]
        place = np.concatenate([np.arange(a, b) for a, b in parts]) if parts else place[:0]
        segment = np.repeat(np.arange(len(parts)), [b - a for a, b in parts])
    return sorted(stable + _stretches(place, segment))


def _stretches(place: np.ndarray, segment: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each series of neighbouring places in one segment."""
    if not len(place):
        return []
    cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(segment) != 0))
    return list(zip(place[np.append(0, cut + 1)].tolist(), (place[np.append(cut, len(place) - 1)] + 1).tolist(), strict=True))


def _equal_words(words: np.ndarray, lag: int, at: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words all equal those ``lag`` later."""
    start = end = at
    chunk, last = 64, len(words) - lag
    while end < last:
        stop = min(end + chunk, last)
        other = np.flatnonzero(words[end:stop] != words[end + lag:stop + lag])
        if len(other):
            end += int(other[0])
            break
        end, chunk = stop, 2 * chunk
    chunk = 64
    while start > 0:
        stop = max(start - chunk, 0)
        other = np.flatnonzero(words[stop:start] != words[stop + lag:start + lag])
        if len(other):
            start = stop + int(other[-1]) + 1
            break
        start, chunk = stop, 2 * chunk
    return start, end


def runs_by_lag(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in one segment.

    A run of period p equals itself p words later over a stretch of 3p words or
    more. Blocks of about half that length are therefore compared at places so
    far apart that every such stretch holds one: n/p comparisons for lag p, and
    n log n for all lags. Blocks are compared by hash; equal ones are checked
    and extended word by word.
    """
    found: dict[tuple[int, int], int] = {}
    # For each word the end and period of the known run that reaches furthest.
    reach, step = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    blocks, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    for lag in range(1, len(words) // MIN_REPEATS + 1):
        least = max(MIN_WORDS, MIN_REPEATS * lag) - lag
        while 4 * size <= least + 1:
            blocks, size = mix(blocks[:-size] * _STEP + blocks[size:]), 2 * size
        stride = least - size + 1
        equal = np.flatnonzero(blocks[:-lag:stride] == blocks[lag::stride]) * stride
        # Multiples of a known run's period only give that run again.
        equal = equal[(reach[equal] < equal + lag + size) | (lag % step[equal] != 0)]
        end = 0
        for at in equal.tolist():
            if at < end:
                continue
            start, end = _equal_words(words, lag, at)
            length = end - start + lag
            if end - start >= least and (start, length) not in found:
                found[start, length] = lag
                inside = slice(start, start + length)
                further = reach[inside] < start + length
                reach[inside][further], step[inside][further] = start + length, lag
    return [(start, length, lag) for (start, length), lag in found.items()]


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, in order of start and period."""
    numbers = _numbered(words)
    runs = [(a + start, length, lag) for a, b in frequent_segments(numbers) for start, length, lag in runs_by_lag(numbers[a:b])]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, without those that repeat what a run began with."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs``, the ``runs`` of every whole text and the text ``without_repeats``.

    Runs are ordered by start and period and count words from 0. Words are what
    ASCII white space separates. A null or empty text has no runs and collapses
    to an empty one. Repeated rows stay; other columns don't matter; no rows
    give no rows.
    """
    def run(batches):
        for batch in batches:
            runs, texts, first, size = [], [], 0, 0
            for row, value in enumerate(batch.column(len(keep))):
                # Bytes are split at the same characters as words are.
                words = (value.as_py() or b"").split()
                runs.append(runs_of(words))
                texts.append(collapsed(words, runs[-1]))
                size += len(texts[-1]) + 24 * len(runs[-1])
                if size > OUTPUT_BYTES or row == batch.num_rows - 1:
                    found = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in of_text] for of_text in runs]
                    yield pa.RecordBatch.from_arrays(
                        [*[c.slice(first, len(runs)) for c in batch.columns[:len(keep)]], pa.array(found, pa.list_(_RUN)),
                         pa.array(texts, pa.binary())], names=[*keep, "runs", "without_repeats"])
                    runs, texts, first, size = [], [], row + 1, 0

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
    found = docs.select(*keep, F.col(text).cast("binary").alias("_text")).mapInArrow(
        run, ", ".join([*fields, f"runs {RUNS}", "without_repeats binary"]))
    return found.withColumn("without_repeats", F.col("without_repeats").cast("string"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the longest one and digests of all runs and of the text without repeats.

    The longest run is the first of equally long ones, and of these the one with
    the shortest period; a document without runs has nulls there. Its exponent
    says how many times it repeats, in thousandths.
    """
    found = find_runs(docs, ["doc_id"])
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start"), F.col("_longest.length"),
        F.col("_longest.period"), F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("without_repeats", 256).alias("collapsed_sha256"))
