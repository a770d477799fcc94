"""Mixing sources to target weights.

The words of every source are added up, each source gets a target from its
weight, and target over size is the rate at which its documents are repeated: a
document enters ``floor(rate)`` times, and once more with the probability of
the remaining fraction. Hashes seed that draw, so a rerun takes the same
documents whatever the partitions are.

Independent draws would miss the target of a small source by the size of its
longest documents. So documents of like size share their luck: within blocks of
a source, ordered by size, draws follow a sequence that fills the unit interval
evenly from a hashed start. Each draw by itself stays uniform.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventmart.llm.tables import WORD, stored, unused

SEED = 20240607
# Documents that are put in order together, and the step that spreads them best.
BLOCK, GOLDEN = 5000, 0.6180339887498949


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``weight`` to one row for each source: the weights in turn, by source name, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(turn, place % len(weights)))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row for each source (source, source_size, weight).

    All targets together are ``share`` times all sizes, split by weight. No
    target exceeds ``max_repeats`` times its source; what is cut off goes to
    the others by weight. Sources reach their limit in the order of size over
    weight, so running totals in that order tell where the cutting ends.
    The windows hold one row for each source, not for each document.
    """
    everything = W.partitionBy(F.lit(1))
    before = (everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(W.unboundedPreceding, -1))
    full = F.lit(float(max_repeats)) * F.col("source_size")
    left = (F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    unit = (sources.withColumn("_unit", left / weights_left).withColumn("_full", full)
            .withColumn("_open", F.col("_unit") * F.col("weight") <= F.col("_full")))
    # The first source below its limit fixes what one unit of weight is worth.
    level = F.min(F.when(F.col("_open"), F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(),
                                           "source", "_unit"))).over(everything)["_unit"]
    return (unit.withColumn("_level", level)
            .withColumn("target", F.least("_full", F.coalesce(F.col("_level") * F.col("weight"), F.col("_full"))))
            .drop("_unit", "_full", "_open", "_level"))


def _draws(seed: int) -> Column:
    """A number from 0 to below 1 for each document (source, documents, size, mark), evenly spread among like sizes."""
    block = F.pmod("mark", F.ceil(F.col("documents") / BLOCK).cast("long"))
    place = F.row_number().over(W.partitionBy("source", block).orderBy(F.desc("size"), "mark", "doc_id"))
    start = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", block), 11) / F.lit(float(1 << 53))
    drawn = start + place * F.lit(GOLDEN)
    return drawn - F.floor(drawn)


def _copies(target: Column, size: Column, draw: Column) -> Column:
    rate = F.when(size > 0, target / size).otherwise(0.0)
    return F.floor(rate).cast("int") + (draw < rate - F.floor(rate)).cast("int")


def mix(docs: DataFrame, weigh, share: float, max_repeats: float, seed: int = SEED) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source) enters the mix.

    ``weigh`` adds a positive column ``weight`` to the table of sources
    (source, source_size, documents). Returns doc_id, source, size,
    source_size, target and copies. A null source is a source of its own; null
    and empty texts have no words. Other columns are ignored; no rows give no
    rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count(docs["text"]).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("mark")), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = stored(source_targets(weigh(totals), share, max_repeats), "source-targets")
    targets = targets.select(F.col("source").alias("_source"), "source_size", "documents", "target")
    drawn = (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
             .withColumn("draw", _draws(seed)))
    return drawn.select("doc_id", "source", "size", "source_size", "target",
                        _copies(F.col("target"), F.col("source_size"), F.col("draw")).alias("copies"))


def tempered_weights(power: float):
    """A ``weigh`` function: weights are sizes to a power below 1, which favours small sources."""
    return lambda sources: sources.withColumn("weight", F.pow(F.greatest("source_size", F.lit(1)), F.lit(power)))


def mixed_documents(docs: DataFrame, weigh, share: float, max_repeats: float, always: int = 0,
                    seed: int = SEED) -> DataFrame:
    """The mix itself: rows of ``docs`` repeated; columns stay as they are.

    Every row enters ``always`` times, whatever its source. What comes on top
    follows the sources' targets, set as in ``mix``, but each row draws for
    itself: no text is shuffled, and a source of n documents of like size misses
    its target by a share in the order of 1 / sqrt(n). Equal rows are repeated
    alike. A null source is a source of its own; no rows give no rows.
    """
    size = word_count(docs["text"])
    totals = docs.groupBy("source").agg(F.sum(size).alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rates = stored(source_targets(weigh(totals), share, max_repeats), "source-targets").select(
        F.col("source").alias("_source"), F.col("source_size").alias("_size"), F.col("target").alias("_target"))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 11) / F.lit(float(1 << 53))
    copies = F.lit(always) + _copies(rates["_target"], rates["_size"], draw)
    copy = unused(docs, "copy")
    return (docs.join(rates, docs["source"].eqNullSafe(rates["_source"]))
            .select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(1), copies)).alias(copy))
            .drop(copy))
