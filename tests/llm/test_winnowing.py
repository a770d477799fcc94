import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm.winnowing import GRAM, WINDOW, compare_versions, fingerprint_texts, likeness, rolling_hashes, winnow


def brute_force(values, window):
    kept = []
    for start in range(max(1, len(values) - window + 1)):
        part = values[start:start + window]
        place = start + max(k for k, v in enumerate(part) if v == min(part))
        kept += [place] if place not in kept else []
    return kept


@pytest.mark.parametrize("text", ["a" * 100, "abc" * 40, "x", "The quick brown fox. " * 3 + "jumps", "é\U0001F600" * 30])
def test_positions_match_brute_force(text):
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    from eventmart.llm.hashing import mix
    hashes = (rolling_hashes(mix(codes + np.uint64(1)), min(GRAM, len(text))) >> np.uint64(32)).tolist()
    assert winnow(text)[1].tolist() == brute_force(hashes, WINDOW)


def test_shared_passages_share_a_hash(words):
    for seed in range(50):
        shared = " ".join(words(20, seed))[:GRAM + WINDOW - 1]
        one, other = " ".join(words(30, seed + 100)) + shared, shared + " ".join(words(9, seed + 200))
        assert np.intersect1d(winnow(one)[0], winnow(other)[0]).size


def test_likeness_and_odd_rows(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "short"), (3, "short"), (4, "y" * 100_000)])
    prints = fingerprint_texts(docs, {"text": "own", "lang": "none"}, ["doc_id"])
    found = prints.select("doc_id", F.size("own.hashes").alias("n"), likeness(F.col("own"), F.col("own")).alias("same"),
                          likeness(F.col("own"), F.col("none")).alias("apart")).collect()
    assert [(r.n > 0, r.same, r.apart) for r in found] == [(False, 1, 1), (False, 1, 1), (True, 1, 0), (True, 1, 0), (True, 1, 0)]
    assert fingerprint_texts(make_docs([]), {"text": "own"}, ["doc_id"]).count() == 0


def test_edited_text_stays_near(spark, words):
    one, other = " ".join(words(400)), " ".join(words(400))
    cut = len(one) * 3 // 4
    row = compare_versions(spark.createDataFrame([(1, one, one[:cut] + other[:len(one) - cut], other)],
                                                 "doc_id long, text string, edited_text string, next_text string")).first()
    assert row.near_edited == pytest.approx(0.75, abs=0.08)
    assert row.near_next == 0
    assert row.n_chars == len(one)
