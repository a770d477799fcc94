"""Exact deduplication by a tree merge of sorted digest runs.

Every text is reduced to the SHA-256 digest of its characters without white
space. Documents are dealt into runs by a hash of their id. A run holds one
entry for each digest: its size and its best document. Runs are then merged,
``FAN_IN`` at a time, until one is left; each merge keeps the best document of
each digest. An entry also carries the length of the text it was made from, so
two texts count as equal only if digest and length agree.

The best entry is a struct, which Spark merges by sorting: the map side of each
shuffle writes sorted, already reduced runs, so a text with millions of copies
arrives as one entry for each task. The decisions travel back down the same
tree: documents meet them by digest and run, never all copies under one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tables import SPACE_CLASS, stored, unused

RUNS = 64
FAN_IN = 8


def _digest(text) -> tuple:
    """Digest and byte length of a text without white space; null counts as empty."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS + "+", "")
    return F.sha2(bare, 256), F.octet_length(bare)


def merge_runs(entries: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge entries (text_sha256, n_bytes, run, best, group_size) until one run is left."""
    while runs > 1:
        runs = -(-runs // fan_in)
        entries = (entries.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                   .groupBy("text_sha256", "n_bytes", "run")
                   .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
    return entries.drop("run")


def _first_entries(digests: DataFrame) -> DataFrame:
    best = F.struct((-F.col("n_chars")).alias("less_text"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    return (digests.groupBy("text_sha256", "n_bytes", "run")
            .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("group_size")))


def _digests(docs: DataFrame) -> DataFrame:
    digest, n_bytes = _digest(F.col("text"))
    return docs.select("doc_id", digest.alias("text_sha256"), n_bytes.alias("n_bytes"),
                       F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): the document that stays for its text.

    Of equal texts, the one with the most characters in its original form
    stays, then the one with the smallest id; a row without an id stays only
    if no equal text has one. Null texts equal empty ones. Rows that repeat an
    id share its decision. Other columns are ignored; no rows give no rows.
    """
    digests = stored(_digests(docs), "text-digests")
    entries = _first_entries(digests)
    key = ["text_sha256", "n_bytes"]
    decided = (entries.select(*key, "run").join(merge_runs(entries), key)
               .select(*key, "run", F.col("best.doc_id").alias("keep_id"), "group_size"))
    return digests.join(decided, [*key, "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each different text, chosen as in ``exact_groups``; all columns stay."""
    best = merge_runs(_first_entries(stored(_digests(docs), "text-digests")))
    # Both sides name a document by digest and id, so texts are shuffled once for join and repeats alike.
    sha, own = unused(docs, "text_sha256"), unused(docs, "own_id")
    name = lambda doc_id: F.coalesce(doc_id.cast("string"), F.lit("none"))
    keepers = best.select(F.col("text_sha256").alias(sha), name(F.col("best.doc_id")).alias(own))
    marked = docs.withColumn(sha, _digest(docs["text"])[0]).withColumn(own, name(docs["doc_id"]))
    return marked.join(keepers.hint("merge"), [sha, own], "left_semi").dropDuplicates([sha, own]).select(
        *[marked[c] for c in docs.columns])
