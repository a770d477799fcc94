"""Jobs over a folder of corpus tables: each takes (spark, source folder).

They bind the operators of this subpackage to the tables ``documents``,
``labels``, ``pages`` and ``embeddings`` with production parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import (
    exact_dedup,
    jaccard_join,
    main_text,
    mixing,
    pieces,
    pivot_clusters,
    ppm_language,
    quality,
    repeated_passages,
    url_filter,
)
from eventmart.llm.tables import read_table, stored

# Sources weigh 3, 1, 2 in turn; the mix has half as many words again as the corpus.
SOURCE_WEIGHTS, MIX_SHARE, MAX_REPEATS = (3, 1, 2), 1.5, 2

# Sites and languages to leave out or to take whatever their addresses say.
SITE_RULES = (
    url_filter.Rule("net", "/", url_filter.BLOCK),
    url_filter.Rule("example.net", "/en/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/de/", url_filter.BLOCK),
    url_filter.Rule("org", "/fr/", url_filter.ALLOW),
)


def held_out(doc_id: Column) -> Column:
    """Every third document, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def mix_sources(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document enter a mix with set weights for the sources."""
    mixed = mixing.mix(read_table(spark, source, "documents"),
                       lambda sources: mixing.cyclic_weights(sources, SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS)
    return mixed.select("doc_id", F.col("size").cast("long").alias("size"), F.col("source_size").cast("long").alias("source_size"),
                        F.col("target").cast("double").alias("target"),
                        (F.col("size") * F.col("copies")).cast("long").alias("taken"), "source", "copies")


def group_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """For each document, the one that stays of all with the same text but for white space."""
    return exact_dedup.exact_groups(read_table(spark, source, "documents"))


def group_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.9 over three-word sequences."""
    return jaccard_join.similar_groups(read_table(spark, source, "documents"), width=3, percent=90)


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of each document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, source, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    trees = ppm_language.train(docs.filter("not held_out"))
    return ppm_language.identify(docs, trees, ["doc_id", "held_out"])


def encode_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    vocabulary = pieces.load_vocabulary(pieces.default_vocabulary_path())
    return pieces.decode_documents(pieces.encode_documents(read_table(spark, source, "documents"), vocabulary), vocabulary)


def classify_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents that aren't held out."""
    described = stored(quality.document_statistics(read_table(spark, source, "documents")), "document-statistics")
    labels = read_table(spark, source, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.train(described.filter(~held_out(F.col("doc_id"))).join(labels, "doc_id"))
    return quality.score(described, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def extract_pages(spark: SparkSession, source: str) -> DataFrame:
    """Main text of each web page."""
    pages = read_table(spark, source, "pages")
    texts = main_text.extract_main_text(pages, main_text.learn_tag_costs(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def find_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages.repeated_passages(read_table(spark, source, "documents"))


def filter_addresses(spark: SparkSession, source: str) -> DataFrame:
    """Whether each web page may be used, by its address: rules for sites first, then words in the address."""
    url = F.col("url")
    judged = read_table(spark, source, "pages").select(
        "page_id", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"),
        url_filter.judge(url, SITE_RULES).alias("judgement"))
    return judged.select("page_id", "host", "path", "judgement.rule", "judgement.verdict", "judgement.terms")


def cluster_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Embeddings in eight clusters, with the sum of squared distances in each."""
    order = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    return pivot_clusters.with_inertia(*pivot_clusters.cluster_vectors(
        read_table(spark, source, "embeddings"), "vec_id", "embedding", order))
