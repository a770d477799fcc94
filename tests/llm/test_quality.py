import os

import numpy as np

from eventmart.llm.quality import STATISTICS, document_statistics, score, statistics, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "crc32(cast(doc_id as string)) % 3 = 1 as held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality as label")
    described = document_statistics(docs).join(labels, "doc_id").join(docs.select("doc_id", "held_out"), "doc_id")
    model = train(described.filter("not held_out"))
    rows = score(described.filter("held_out"), model).join(labels, "doc_id").collect()
    good, bad = [r.score for r in rows if r.label == 1], [r.score for r in rows if r.label == 0]
    assert np.mean([r.predicted == r.label for r in rows]) > 0.97
    assert np.mean([g > b for g in good for b in bad]) > 0.98


def test_odd_texts_have_a_score(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, " \n "), (4, "x" * 300_000), (None, "\x00\U0001F600")])
    model = train(document_statistics(docs).selectExpr("statistics", "if(doc_id = 4, 1, 0) as label"))
    rows = score(document_statistics(docs), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
    assert rows[0].score == rows[1].score
    assert len(statistics(None)) == STATISTICS
    assert score(document_statistics(make_docs([])), model).count() == 0


def test_one_class_only(make_docs):
    described = document_statistics(make_docs([(1, "a"), (2, "b")]))
    model = train(described.selectExpr("statistics", "1 as label"))
    assert {r.score for r in score(described, model).collect()} == {0.5}
