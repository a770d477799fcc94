"""A pipeline from raw documents to training tokens.

``STAGES`` lists the steps in order. Each takes (spark, documents, source
folder) and returns a table; ``run`` writes it to shared storage and hands it
to the next. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import exact_dedup, jaccard_join, mixing, pieces, ppm_language
from eventmart.llm.tables import read_table, stored

# Near copies share four fifths of their five-word sequences.
NEAR_WIDTH, NEAR_PERCENT = 5, 80
# Every document enters the mix once. A quarter of all words comes on top, from
# small sources rather than large ones; no source enters more than twice.
EXTRA_SHARE, EXTRA_REPEATS, EXTRA_POWER = 0.25, 1, 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents in none of the languages that the corpus is labelled with."""
    return ppm_language.in_known_languages(docs, ppm_language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = jaccard_join.similar_groups(docs, NEAR_WIDTH, NEAR_PERCENT)
    dropped = stored(groups.filter("doc_id != component_id").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Repeat documents of small sources."""
    return mixing.mixed_documents(docs, mixing.tempered_weights(EXTRA_POWER), EXTRA_SHARE, EXTRA_REPEATS, always=1)


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, pieces.load_vocabulary(pieces.default_vocabulary_path()))


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode pieces", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of ``source``."""
    docs = read_table(spark, source, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source), name.replace(" ", "-"))
    return docs
