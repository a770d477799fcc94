from collections import Counter

import numpy as np

from eventmart.llm.repeated_passages import PASSAGE, repeated_passages, window_rows, without_repeats


def covered(rows):
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.first_word, r.end_word))
    return found


def test_planted_passages(make_docs, words):
    """Passages of different lengths in otherwise different texts."""
    rows, want = [], {}
    for k in range(40):
        length = (PASSAGE - 2, PASSAGE, 60, 130)[k % 4]
        shared = words(length)
        for side in range(2):
            before = words(5 + 7 * k)
            rows.append((2 * k + side, " ".join([*before, *shared, *words(30)]).title()))
            if length >= PASSAGE:
                want[2 * k + side] = set(range(len(before), len(before) + length))
    found = covered(repeated_passages(make_docs(rows)).collect())
    assert found.keys() == want.keys()
    assert all(want[k] <= found[k] and len(found[k] - want[k]) <= 2 for k in want)


def test_copies_and_repeats_within_a_text(make_docs, words):
    text, block = " ".join(words(200)), " ".join(words(70))
    docs = make_docs([(1, text), (2, text), (2, text), (3, f"{block} {' '.join(words(10))} {block}"), (4, None), (5, ""), (None, text)])
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 3}
    assert [(r.first_word, r.n_words) for r in found if r.doc_id == 1] == [(0, 200)]
    assert len([r for r in found if r.doc_id == 3]) == 2
    assert repeated_passages(make_docs([])).count() == 0


def test_many_tasks_give_the_same_spans(spark, make_docs, words):
    text = " ".join(words(400))
    docs = make_docs([(k, text) for k in range(30)] + [(99, " ".join(words(300)))])
    few = covered(repeated_passages(docs).collect())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 97)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        assert covered(repeated_passages(docs).collect()) == few
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert few == {k: set(range(400)) for k in range(30)}


def test_passages_with_parts_that_are_common_elsewhere(make_docs, words):
    """Rare words before, after or around a text that many other documents have too."""
    texts = []
    for common, before, after in ((45, 15, 0), (45, 0, 15), (40, 8, 8), (30, 30, 0)):
        notice, left, right = words(common), words(before), words(after)
        texts += [words(20) + left + notice + right + words(20) for _ in range(2)]
        texts += [words(20) + notice + words(20) for _ in range(60)]
        texts += [words(20) + left + notice + words(20) for _ in range(30)]
        texts += [words(20) + notice + right + words(20) for _ in range(30)]
    windows = lambda text: [tuple(text[k:k + PASSAGE]) for k in range(len(text) - PASSAGE + 1)]
    n = Counter(w for text in texts for w in windows(text))
    want = {}
    for doc, text in enumerate(texts):
        for k, window in enumerate(windows(text)):
            if n[window] > 1:
                want.setdefault(doc, set()).update(range(k, k + PASSAGE))
    assert covered(repeated_passages(make_docs([(k, " ".join(t)) for k, t in enumerate(texts)])).collect()) == want


def test_windows_are_told_apart_around_a_common_notice(words):
    """Different windows that share many words have different hashes."""
    notice, hashes = words(40), []
    for k in range(25_000):
        hashes.append(window_rows(" ".join([*(f"{k}x{j}" for j in range(10)), *notice]))[3])
    assert len(np.unique(np.concatenate(hashes))) == 25_000


def test_each_passage_stays_in_one_place(make_docs, words):
    notice, other = words(60), words(90)
    texts = [words(30 + k) + notice + words(20) for k in range(40)]
    texts += [words(15) + other + words(5) + other + words(15), other, words(70), words(80) + ["caf\u00e9"] + notice[:50]]
    rows = [(k, "\n ".join(t)) for k, t in enumerate(texts)] + [(100, None), (101, ""), (None, " ".join(other)), (2, "\n ".join(texts[2]))]
    cleaned = without_repeats(make_docs(rows))
    assert cleaned.columns == make_docs([]).columns
    found = cleaned.select("doc_id", "text").collect()
    assert len(found) == len(rows)
    assert {r.text for r in found if r.doc_id in (100, 101)} == {None, ""}
    windows = lambda text: [tuple(text[k:k + PASSAGE]) for k in range(len(text) - PASSAGE + 1)]
    left = Counter(w for doc, text in {(r.doc_id, r.text or "") for r in found} for w in windows(text.split()))
    assert max(left.values()) == 1
    assert set(windows(notice)) | set(windows(other)) <= set(left)
    kept = {r.doc_id: r.text for r in found}
    assert kept[42] == rows[42][1]
    assert all(kept[k].split()[:30 + k] == texts[k][:30 + k] and kept[k].split()[-20:] == texts[k][-20:] for k in range(40))


def test_nothing_to_cut_from(make_docs):
    assert without_repeats(make_docs([])).count() == 0
