"""Passages that occur more than once in a corpus.

A suffix array sorts the rest of every text from every word on; a passage of
``PASSAGE`` words repeats where two neighbours begin with as many equal words.
For that, only these first words of a suffix count, and only whether they are
equal. So suffixes are compared by a hash of them, called a window here. Every
window of every text takes part, however common its words are elsewhere.

Most windows occur once, and they are ruled out many at a time. Each window has
a chosen word: where the five-word sequence with the smallest hash begins, among
its first ``CHOICES``. Neighbouring windows mostly choose the same word and make
one row. Equal windows choose alike, and share at least ``SHARED`` words from
there on, so rows are sorted by a hash of these:

- a row without a neighbour of the same hash has no repeated window;
- rows with the same words from their first window to their last are copies, and
  one of them stands for all in what follows;
- the windows of the other rows are counted one by one.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventmart.llm.hashing import mix, word_hashes
from eventmart.llm.tables import slices, stored, unused

PASSAGE, SEQUENCE, CHOICES = 50, 5, 24
SHARED = PASSAGE - CHOICES + 1
BASE = 0x9E3779B97F4A7C15
ROW = "shared long, whole long, doc_id long, first_word int, windows binary"
FOUND = "doc_id long, first_word int, end_word int, other_doc_id long, window long, copied boolean"


@lru_cache(maxsize=64)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, from 0 on."""
    return tuple(np.cumprod(np.array([1] + [base] * (size - 1), np.uint64), dtype=np.uint64)
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


def chosen_words(sequences: np.ndarray) -> np.ndarray:
    """For each ``CHOICES`` consecutive sequences, the place of the smallest hash, the rightmost of equal ones."""
    places = np.uint64(0xFFFFFFFF)
    least = (sequences & ~places) | (places - np.arange(len(sequences), dtype=np.uint64))
    width = 1
    while 2 * width <= CHOICES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if CHOICES > width:
        least = np.minimum(least[:width - CHOICES], least[CHOICES - width:])
    return (places - (least & places)).astype(np.int64)


def window_rows(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a text: hash of the shared words, hash of all words, first window; then the hashes of all windows."""
    words = word_hashes(text)[0]
    n = len(words) - PASSAGE + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    up, down = _powers(1 << len(words).bit_length())
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)))
    each = lambda width: mix((total[width:] - total[:-width]) * down[:len(total) - width])
    between = lambda first, end: mix((total[end] - total[first]) * down[first])
    chosen = chosen_words(each(SEQUENCE))[:n]
    first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
    last = np.append(first[1:], n) - 1
    chosen = chosen[first]
    return between(chosen, chosen + SHARED), between(first, last + PASSAGE), first, each(PASSAGE)


def _rows(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            shared, whole, first, windows = zip(*(window_rows(t.as_py()) for t in batch.column(1)), strict=True)
            before = np.cumsum([0, *map(len, windows)])
            ends = np.append(np.concatenate([f + b for f, b in zip(first, before[:-1], strict=True)]), before[-1])
            parts = [None, pa.py_buffer((8 * ends).astype(np.int32)), pa.py_buffer(np.concatenate(windows))]
            yield pa.record_batch({
                "shared": np.concatenate(shared).view(np.int64), "whole": np.concatenate(whole).view(np.int64),
                "doc_id": np.repeat(np.asarray(batch.column(0)), [len(f) for f in first]),
                "first_word": np.concatenate(first).astype(np.int32),
                "windows": pa.Array.from_buffers(pa.binary(), len(ends) - 1, parts)})

    return docs.filter("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(run, ROW)


def compare_neighbours(batches):
    """Spans of rows that are copies, and the windows that are left to count.

    Of a span, ``copied`` tells that an earlier place has the same words.

    Rows come sorted. Those at either end of a batch may go on in another one, so
    their windows are always counted.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        shared, whole, doc, first = (np.asarray(batch.column(k)) for k in range(4))
        column = batch.column(4)
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 8
        hashes, count = np.frombuffer(column.buffers()[2], np.uint64, ends[-1]), np.diff(ends)
        opens = np.concatenate(([True], shared[1:] != shared[:-1]))
        leads = np.flatnonzero(opens | np.concatenate(([True], whole[1:] != whole[:-1])))
        size = np.diff(np.append(leads, len(doc)))
        group = np.cumsum(opens)[leads] - 1
        counted = np.bincount(group) > 1
        counted[[0, -1]] = True

        lead, copies = np.repeat(leads, size), np.flatnonzero(np.repeat(size, size) > 1)
        other = np.where(lead[copies] == copies, copies + 1, lead[copies])
        yield _output(len(copies), doc_id=doc[copies], first_word=first[copies],
                      end_word=(first + count + PASSAGE - 1).astype(np.int32)[copies], other_doc_id=doc[other],
                      copied=(doc[lead[copies]] != doc[copies]) | (first[lead[copies]] != first[copies]))

        left, copied = leads[counted[group]], size[counted[group]] > 1
        own = np.repeat(np.arange(len(left)), count[left])
        step = np.arange(len(own)) - np.repeat(np.cumsum(count[left]) - count[left], count[left])
        row = left[own]
        word = (first[row] + step).astype(np.int32)
        window = mix(shared[row].view(np.uint64) + hashes[ends[row] + step])
        yield _output(len(own), doc_id=doc[row], first_word=word, end_word=word + np.int32(PASSAGE),
                      window=window.view(np.int64), copied=copied[own])


def _output(rows: int, **columns) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "first_word": pa.int32(), "end_word": pa.int32(), "other_doc_id": pa.int64(),
             "window": pa.int64(), "copied": pa.bool_()}
    return pa.record_batch({name: columns.get(name, pa.nulls(rows, kind)) for name, kind in kinds.items()})


def _compared(docs: DataFrame) -> DataFrame:
    """Spans and windows of all texts, after neighbours in sorted order were compared."""
    order = ["shared", "whole", "doc_id", "first_word"]
    return stored(_rows(docs).repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(compare_neighbours, FOUND), "passage-windows")


def _joined(spans: DataFrame) -> DataFrame:
    """Spans of a document that touch or overlap, made one: doc_id, first_word, end_word, other_doc_id."""
    by_place = W.partitionBy("doc_id").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(by_place.rowsBetween(W.unboundedPreceding, -1))
    opened = F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int")
    return (spans.withColumn("opens", opened).withColumn("passage", F.sum("opens").over(by_place))
            .groupBy("doc_id", "passage")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.min("other_doc_id").alias("other_doc_id")).drop("passage"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each repeated passage of each document of ``docs`` (doc_id, text).

    Returns doc_id, first_word and end_word (numbers of words, the end is not
    included), n_words, and other_doc_id, a document that shares a part of it. A
    passage may repeat within one document; then other_doc_id can be its own.
    Texts under ``PASSAGE`` words, null texts and rows without an id have no
    passages. Words are compared by hashes. Other columns are ignored.
    """
    found = _compared(docs)
    windows = found.filter("window is not null").drop("end_word", "other_doc_id")
    repeated = (windows.groupBy("window")
                .agg(F.sum(F.when(F.col("copied"), 2).otherwise(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .filter("n > 1"))
    counted = windows.join(repeated, "window").select(
        "doc_id", "first_word", (F.col("first_word") + PASSAGE).alias("end_word"),
        F.when(F.col("low") == F.col("doc_id"), F.col("high")).otherwise(F.col("low")).alias("other_doc_id"))
    spans = (found.filter("window is null").select(counted.columns).union(counted)
             .groupBy("doc_id", "first_word", "end_word").agg(F.min("other_doc_id").alias("other_doc_id")))
    return _joined(spans).select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "other_doc_id")


def cut_words(text: str, spans: list[dict]) -> str:
    """``text`` without the words of ``spans``, which are in order and apart, and the white space after them."""
    data, kept, at = text.encode(), [], 0
    start = np.append(word_hashes(text)[1], len(data))
    for span in spans:
        kept.append(data[at:start[span["first_word"]]])
        at = start[span["end_word"]]
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with each repeated passage left in one place only.

    Every ``PASSAGE`` words that occur in several places stay in the first of
    them, by a hash of id and text, and are cut from the others. So each cut word
    stays somewhere with the words around it. Rows are never dropped: a text that
    is all repeated becomes empty. Rows that agree in id and text count as one
    place and stay alike. Null texts stay null, and rows without an id take part.
    """
    place, cuts = unused(docs, "place"), unused(docs, "cuts")
    placed = docs.withColumn(place, F.xxhash64("doc_id", "text"))
    found = _compared(placed.select(F.col(place).alias("doc_id"), "text"))
    windows = found.filter("window is not null")
    first = windows.groupBy("window").agg(F.min(F.struct("doc_id", "first_word")).alias("first")).select("window", "first.*")
    later = (windows.join(first.withColumnsRenamed({"doc_id": "first_id", "first_word": "first_place"}), "window")
             .filter("doc_id != first_id or first_word != first_place"))
    spans = found.filter("window is null and copied").union(later.select(found.columns))
    joined = (_joined(spans).groupBy(F.col("doc_id").alias(place))
              .agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias(cuts)))
    text, columns = docs.columns.index("text"), docs.columns

    def cut(batches):
        for batch in (part for whole in batches for part in slices(whole, text)):
            texts = [t.as_py() if s.as_py() is None else cut_words(t.as_py(), s.as_py())
                     for t, s in zip(batch.column(text), batch.column(len(columns)), strict=True)]
            own = batch.select(range(len(columns)))
            yield own.set_column(text, own.schema.field(text), pa.array(texts, own.schema.field(text).type))

    return placed.join(joined, place, "left").select(*[F.col(f"`{c}`") for c in columns], cuts).mapInArrow(cut, docs.schema)
