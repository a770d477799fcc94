"""Exact join of documents whose sets of word sequences are similar.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of elements. The universe of element hashes is cut into more segments
than that, so two similar sets agree on at least one segment. Sets are indexed
by their segments:

- The bound follows from the size, so sizes fall into bands with a segmentation
  each. A set is indexed in its own band and, if it can be the smaller partner
  of a larger set, in the next one.
- A segment is indexed as it is and tolerates no difference; or it is twice as
  wide and is indexed with every set that lacks one of its elements, and then
  tolerates one difference. The first kind writes less, the second finds fewer
  unrelated pairs. The cheaper kind is chosen for each band by the number of
  documents.
- Hashes scatter the differences of large sets, so many fall into the same
  segments. Fewer and wider segments then do: a pair at the very limit is missed
  with a chance below ``MISSED``, which is in the order of two hashes being equal.

Candidates are then verified on their whole sets. A group of thousands of near
copies would have millions of pairs, so pairs are taken in two steps. First,
every member of an index entry is compared with the entry's most typical member.
That joins most groups. Then, within each entry, only pairs that are still in
different groups are compared; the others can't change any group. Before whole
sets are compared, a sketch rules out most pairs that differ too much: each
element flips one of ``SKETCH_WORDS * 64`` bits, so the bits in which two sets
differ are never more than the elements in which they do.

Texts made from one template share whole segments without being similar. Where
more than ``CROWDED`` sets of an entry are outside its largest group, the entry
costs too much. Its sets are then indexed by segments of one element each, and
only by their rarest ones: similar sets always share one of these.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventmart.llm.components import components
from eventmart.llm.hashing import mix, shingle_set
from eventmart.llm.tables import slices, stored

BAND_GROWTH = 1.5
# Assumed chance that a set has a given element of an unrelated one.
SHARED_BY_CHANCE = 0.01
SKETCH_WORDS = 8
# More segments than differences, as some segments have no elements.
SPARE = 1.15
# Chance to miss a pair at the very limit, for large sets only.
MISSED = 1e-12
CROWDED = 100


@dataclass(frozen=True)
class Band:
    """Segmentation for pairs whose larger set has ``low`` to below ``high`` elements."""

    number: int
    low: int
    high: int
    smallest: int
    differences: int
    segments: int
    tolerant: bool
    scattered: bool


@lru_cache(maxsize=256)
def _cuts(segments: int) -> np.ndarray:
    """Where equal segments of the universe end."""
    return (np.arange(1, segments, dtype=np.float64) / segments * 2.0 ** 64).astype(np.uint64)


def _scattered_segments(differences: int, common: int) -> int | None:
    """The fewest segments, if fewer than the differences, of which randomly placed
    ``differences`` leave one with ``common`` elements alone but for a chance of ``MISSED``."""
    segments = np.linspace(0.02, 1, 99) * differences
    if not differences:
        return None
    alone = np.exp(-differences / segments) * -np.expm1(-common / segments)
    enough = np.flatnonzero(segments * np.log1p(-alone) <= np.log(MISSED))
    return int(np.ceil(segments[enough[0]])) if len(enough) else None


def plan_bands(percent: int, documents: int, largest: int = 1 << 40) -> list[Band]:
    """Bands for a similarity of at least ``percent`` / 100 among so many documents."""
    bands, low = [], 1
    while low <= largest:
        high = max(low + 1, int(low * max(BAND_GROWTH, 100 / percent)) + 1)
        differences = 2 * (high - 1) * (100 - percent) // (100 + percent)
        smallest = -(-low * percent // 100)
        scattered = _scattered_segments(differences, smallest)
        segments = scattered or int(SPARE * differences) + 1
        wide = int(SPARE * differences / 2) + 1
        exact = segments * (1 + documents * SHARED_BY_CHANCE ** (low / segments))
        tolerant = wide * (1 + low / wide * (1 + documents * SHARED_BY_CHANCE ** max(low / wide - 1, 1)))
        if differences and tolerant < exact:
            bands.append(Band(len(bands), low, high, smallest, differences, wide, True, False))
        else:
            bands.append(Band(len(bands), low, high, smallest, differences, segments, False, bool(scattered)))
        low = high
    return bands


def signatures(own: np.ndarray, bands: list[Band], percent: int) -> np.ndarray:
    """Index entries of one set, given as sorted hashes.

    Segments without elements would be shared by all sets of a band. They are
    left out unless a similar set might agree on nothing else. For that, it must
    differ in each of the ``filled`` segments, and, if sets that lack one element
    are indexed too, twice in each segment of several elements.
    """
    found = []
    for band in bands:
        if not band.smallest <= len(own) < band.high:
            continue
        mixed = mix(own)
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
        ends = np.concatenate(([0], np.searchsorted(own, _cuts(band.segments)), [len(own)]))
        sums, counts = total[ends[1:]] - total[ends[:-1]], np.diff(ends)
        salt = mix(np.arange(len(sums), dtype=np.uint64) + np.uint64(band.number << 32))
        differences = min(band.differences, len(own) * (100 - percent) // percent)
        filled, several = int((counts > 0).sum()), int((counts > 1).sum())
        lacking = not band.scattered and (band.tolerant or filled <= differences)
        least = 0 if lacking and filled + several <= differences else 1
        found.append(mix(sums + salt)[counts >= least])
        if lacking:
            place = np.repeat(np.arange(len(sums)), counts)
            found.append(mix(sums[place] - mixed + salt[place])[counts[place] > least])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _key(own: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(np.array([mix(own).sum(dtype=np.uint64) + np.uint64(len(own))])).view(np.int64)[0])


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """One row for each document: doc_id, set_key (null if it has no words), n_shingles and sketch."""
    def describe(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            sets = [shingle_set(t.as_py(), width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([_key(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([sketch(s) for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "set_key", "n_shingles", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, set_key long, n_shingles long, sketch array<long>")


def index_entries(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The index: one row (set_key, entry) for each entry of each document.

    It is several times as large as what is read from it, so it is computed
    again for each use and never written.
    """
    bands = plan_bands(percent, docs.count())

    def index(batches):
        for batch in (part for whole in batches for part in slices(whole, 0)):
            sets = [s for s in (shingle_set(t.as_py(), width) for t in batch.column(0)) if len(s)]
            entries = [signatures(s, bands, percent).view(np.int64) for s in sets]
            if entries:
                keys = np.repeat(np.array([_key(s) for s in sets], np.int64), [len(e) for e in entries])
                yield pa.record_batch({"set_key": keys, "entry": np.concatenate(entries)})

    return docs.filter("doc_id is not null").select("text").mapInArrow(index, "set_key long, entry long")


def sketch(own: np.ndarray) -> np.ndarray:
    """Parity of the elements that fall on each bit."""
    bits = np.bincount((own % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """Whole sets (set_key, elements) of the ``wanted`` documents (doc_id, set_key)."""
    def build(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column(1)], pa.binary())],
                names=["set_key", "elements"])

    return (docs.select("doc_id", "text").join(wanted, "doc_id").select("set_key", "text")
            .mapInArrow(build, "set_key long, elements binary"))


def _similar(pairs: DataFrame, described: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets reach the similarity; only these sets are built."""
    def compare(batches):
        for batch in batches:
            good = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
                both = np.sort(np.concatenate((one, other)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= percent * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    sets = stored(_sets(docs, stored(keys.join(described.select("set_key", "doc_id"), "set_key"), "wanted-sets"), width), "sets")
    own = lambda side: sets.select(F.col("set_key").alias(side), F.col("elements").alias(f"of_{side}"))
    return (pairs.join(own("b"), "b").join(own("a"), "a").select("a", "b", "of_a", "of_b")
            .mapInArrow(compare, "a long, b long"))


def _can_match(one: str, other: str, percent: int):
    """Whether the sketches of two sets differ in no more bits than similar sets of their sizes may."""
    apart = sum(F.bit_count(F.col(f"{one}.sketch")[k].bitwiseXOR(F.col(f"{other}.sketch")[k])) for k in range(SKETCH_WORDS))
    sizes = F.col(f"{one}.size"), F.col(f"{other}.size")
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * percent)
            & (apart * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent)))


def _candidates(one: DataFrame, other: DataFrame, condition, percent: int) -> DataFrame:
    """Different pairs (a, b) of the rows of two tables with the same entry that ``condition`` and their sketches admit."""
    return (one.alias("one").join(other.alias("other"), (F.col("one.entry") == F.col("other.entry")) & condition
                                  & _can_match("one", "other", percent))
            .select(F.least("one.set_key", "other.set_key").alias("a"), F.greatest("one.set_key", "other.set_key").alias("b"))
            .distinct())


def rarest_elements(docs: DataFrame, wanted: DataFrame, width: int, percent: int) -> DataFrame:
    """The rarest elements (set_key, entry) of the ``wanted`` documents (doc_id).

    A similar set lacks at most ``100 - percent`` of a hundred elements. Each set
    gives one element more than that, in an order that is the same for all sets.
    """
    def spread(batches):
        for batch in (part for whole in batches for part in slices(whole, 0)):
            sets = [s for s in (shingle_set(t.as_py(), width) for t in batch.column(0)) if len(s)]
            if sets:
                sizes = [len(s) for s in sets]
                yield pa.record_batch({
                    "set_key": np.repeat(np.array([_key(s) for s in sets], np.int64), sizes),
                    "entry": np.concatenate(sets).view(np.int64),
                    "places": np.repeat(np.array([n * (100 - percent) // 100 + 1 for n in sizes], np.int64), sizes)})

    elements = stored(docs.select("doc_id", "text").join(wanted, "doc_id").select("text")
                      .mapInArrow(spread, "set_key long, entry long, places long"), "set-elements")
    counts = elements.groupBy("entry").agg(F.count(F.lit(1)).alias("n"))
    place = F.dense_rank().over(W.partitionBy("set_key").orderBy("n", "entry"))
    return (elements.join(counts, "entry").withColumn("place", place)
            .filter("place <= places and n > 1").select("set_key", "entry").distinct())


def _across_groups(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidates in different groups, from entries that aren't crowded; and the sets of the crowded ones.

    Only sets outside an entry's largest group are compared with all of the entry.
    """
    groups = members.groupBy("entry", "label").agg(F.count(F.lit(1)).alias("n"))
    entries = (groups.groupBy("entry").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
               .filter("n > main.n").select("entry", F.col("main.label").alias("main"), (F.col("n") - F.col("main.n")).alias("outside")))
    left = stored(members.join(entries, "entry"), "open-entries")
    few = left.filter(F.col("outside") <= CROWDED)
    pairs = _candidates(few.filter("label != main"), few, F.col("one.label") != F.col("other.label"), percent)
    return pairs, left.filter(F.col("outside") > CROWDED).select("set_key").distinct()


def link_sets(docs: DataFrame, indexed: DataFrame, width: int, percent: int) -> DataFrame:
    """Groups of different sets that similar pairs connect: (node, label), for linked sets only."""
    entries = index_entries(docs, width, percent)
    common = (entries.groupBy("entry").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high"))
              .filter("low < high").select("entry"))
    members = stored(entries.join(common, "entry").distinct(), "index-members")
    described = stored(indexed.groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")), "described-sets")
    # A set with few elements of its own shares many entries; it is typical of its group.
    shared = members.groupBy("set_key").agg(F.count(F.lit(1)).alias("shared"))
    sized = shared.join(described.drop("doc_id"), "set_key")
    members = stored(members.join(sized, "set_key"), "index-members")
    typical = members.groupBy("entry").agg(F.min(F.struct((-F.col("shared")).alias("less"), "set_key", "size", "sketch")).alias("hub"))
    first = _candidates(members, typical.select("entry", "hub.*"), F.col("one.set_key") != F.col("other.set_key"), percent)
    first = stored(first, "typical-pairs")
    links = stored(_similar(first, described, docs, width, percent), "links")
    groups = components(links)

    def labelled(entries):
        return (entries.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
                .withColumn("label", F.coalesce("label", "set_key")))

    rest, crowded = _across_groups(labelled(members), percent)
    crowded = stored(crowded.join(described.select("set_key", "doc_id"), "set_key"), "crowded-sets")
    if not crowded.isEmpty():
        rare = rarest_elements(docs, crowded.select("doc_id"), width, percent)
        rare = stored(labelled(rare.join(described.drop("doc_id"), "set_key")), "rare-elements")
        rest = rest.union(_candidates(rare, rare, F.col("one.label") < F.col("other.label"), percent)).distinct()
    rest = rest.join(first, ["a", "b"], "left_anti")
    rest = stored(rest, "late-pairs")
    more = stored(_similar(rest, described, docs, width, percent), "links")
    return groups if more.isEmpty() else components(links.union(more))


def similar_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    A document's set has its distinct sequences of ``width`` words; with fewer
    words, the whole text is one. Documents link when 100 times the common
    elements are at least ``percent`` times all elements; ``component_id`` is the
    smallest id that links reach. Null and empty texts have empty sets and link
    with nothing. Rows without an id are grouped by the others' ids; their
    component is null if no other is in it. Elements are compared by 64-bit
    hashes. Other columns are ignored; no rows give no rows.
    """
    indexed = stored(document_sets(docs, width), "document-sets")
    groups = link_sets(docs, indexed.filter("doc_id is not null"), width, percent)
    owned = (indexed.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
             .join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
             .withColumn("label", F.coalesce("label", "set_key")))
    smallest = owned.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = stored(owned.join(smallest, "label").select("set_key", "component_id"), "set-groups")
    return (indexed.join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
