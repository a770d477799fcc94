import random

import numpy as np

from eventmart.llm.ppm_language import SYMBOLS, TABLE_BYTES, build_trees, identify, in_known_languages, symbols, train


def test_held_out_accuracy(odd_documents):
    docs = odd_documents.selectExpr("*", "crc32(cast(doc_id as string)) % 3 = 1 as held_out")
    trees = train(docs.filter("not held_out"))
    rows = identify(docs, trees, ["doc_id", "lang", "held_out"]).filter("held_out and lang is not null and lang_pred != 'und'").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_texts_without_letters(make_docs, words):
    docs = make_docs([(1, " ".join(words(60)), "aa"), (2, "xyz kkw qqv " * 30, "bb")])
    trees = train(docs)
    odd = make_docs([(1, None), (2, ""), (3, "123 ½ ② !? €"), (4, "xyz kkw"), (5, "x" * 200_000), (None, "qqv")])
    found = [(r.doc_id, r.lang_pred) for r in identify(odd, trees, ["doc_id"]).collect()]
    assert found[:4] == [(1, "und"), (2, "und"), (3, "und"), (4, "bb")]
    assert found[5] == (None, "bb")
    kept = in_known_languages(odd, trees)
    assert kept.columns == odd.columns
    assert {1, 2, 3}.isdisjoint({r.doc_id for r in kept.collect()})


def test_nothing_learned(make_docs):
    trees = train(make_docs([(1, "abc", None), (2, None, "en")]))
    row = identify(make_docs([(1, "abc")]), trees, ["doc_id"]).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)
    assert identify(make_docs([]), trees, ["doc_id"]).count() == 0


def test_costs_are_probabilities():
    """In every context the chances of all symbols add up to one."""
    text = symbols("the quick brown fox and the other quick fox")
    gram = np.array([int.from_bytes(b"") + sum(int(text[k + j]) * SYMBOLS ** (3 - j) for j in range(4)) for k in range(len(text) - 3)])
    gram, n = np.unique(gram, return_counts=True)
    trees = build_trees(["en"], np.zeros(len(gram), int), gram, n.astype(float), 1000)
    chances = np.exp2(-trees.bits[:, 0].astype(float)).reshape(-1, SYMBOLS).sum(axis=1)
    assert np.allclose(chances, 1, atol=1e-3)
    again, size = trees.code_lengths("the quick fox")
    assert size == 13 and again[0] < trees.code_lengths("zkw vvjqq xpx")[0][0]


def test_tables_of_a_hundred_languages_are_bounded(make_docs):
    """Languages made up for this test: each builds its words from syllables of its own."""
    rng, rows = random.Random(1), []
    for lang in range(100):
        syllables = ["".join(rng.choices("bcdfghklmnprstvz", k=1) + rng.choices("aeiou", k=1)) for _ in range(9)]
        rows += [(8 * lang + k, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(80)), f"l{lang:02}") for k in range(8)]
    docs = make_docs(rows)
    trees = train(docs.filter("doc_id % 8 < 6"))
    assert trees.bits.nbytes < 1.2 * TABLE_BYTES
    found = identify(docs.filter("doc_id % 8 >= 6"), trees, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
