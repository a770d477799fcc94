"""The steps from raw documents to tokens, each on rows made up for it."""

import os

import pytest

import corpus_pipeline
from eventmart.llm.tables import read_table


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "odd")


def kept_ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_languages(spark, source):
    docs = read_table(spark, source, "documents")
    kept = corpus_pipeline.keep_known_languages(spark, docs, source)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    labelled = docs.filter("lang IS NOT NULL AND length(text) > 200").select("doc_id").distinct().collect()
    assert len(ids & {r.doc_id for r in labelled}) >= 0.97 * len(labelled)
    assert not ids & {r.doc_id for r in docs.groupBy("doc_id").agg({"text": "max"}).filter("`max(text)` IS NULL").collect()}


def test_copies(spark, make_docs, words):
    text = words(200, 1)
    near = " ".join([*text[:100], "changed", *text[101:]])
    docs = make_docs([(1, " ".join(text)), (2, "  ".join(text)), (3, near), (4, " ".join(words(200, 2))), (5, None), (6, "")])
    exact = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert exact.columns == docs.columns
    assert len(kept_ids(exact)) == 4 and {3, 4} <= set(kept_ids(exact))
    rest = corpus_pipeline.drop_near_copies(spark, exact, "")
    assert rest.columns == docs.columns
    assert len(kept_ids(rest)) == 3 and 4 in kept_ids(rest)


def test_mix_keeps_every_document(spark, make_docs, words):
    docs = make_docs([(k, " ".join(words(20)), None, "small" if k < 20 else "large") for k in range(200)])
    mixed = kept_ids(corpus_pipeline.mix_sources(spark, docs, ""))
    assert set(mixed) == set(range(200)) and 210 <= len(mixed) <= 300


def test_whole_pipeline(spark, source):
    tokens = corpus_pipeline.run(spark, source)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens"]
    assert tokens.filter("n_tokens != size(token_ids)").isEmpty()
    assert 0 < tokens.select("doc_id").distinct().count() < read_table(spark, source, "documents").count()
