import re
from itertools import combinations

import numpy as np
import pytest

from eventmart.llm import jaccard_join
from eventmart.llm.jaccard_join import plan_bands, signatures, similar_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(own[k:k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()


def brute_force(rows, width, percent):
    sets = {k: shingles(text, width) for k, text in rows}
    group = {k: k for k in sets}
    for a, b in combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_match_brute_force(make_docs, words, width, percent):
    rows, rng = [], np.random.default_rng(3)
    for base in range(6):
        text = words((4, 9, 12, 31, 80, 200)[base])
        for _ in range(25):
            edited = list(text)
            for place in rng.integers(0, len(text), rng.integers(0, 1 + len(text) // 20 + 1)):
                edited[place] = words(1)[0].upper()
            rows.append((len(rows), " ".join(edited)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two")]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(make_docs(rows), width, percent).collect()}
    assert found == brute_force(rows, width, percent)


@pytest.mark.parametrize("documents", [100, 10 ** 12])
def test_similar_sets_share_an_index_entry(documents):
    """Both kinds of segments find every pair within the allowed difference."""
    rng = np.random.default_rng(1)
    bands = plan_bands(90, documents)
    assert any(b.tolerant for b in bands[:20]) == (documents > 10 ** 6)
    for size in (9, 10, 18, 19, 20, 57, 100, 333, 1500):
        for _ in range(40):
            one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
            other = one
            for change in range(size):
                option = (np.delete(other, rng.integers(len(other))) if change % 2 else
                          np.unique(np.append(other, rng.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2))))
                common = len(np.intersect1d(one, option))
                if 100 * common < 90 * (len(one) + len(option) - common):
                    break
                other = option
            assert np.intersect1d(signatures(one, bands, 90), signatures(other, bands, 90)).size


def test_rows_without_id_and_empty_table(make_docs):
    found = similar_groups(make_docs([(None, "a b c d"), (7, "a b c d"), (3, "A b\nc d"), (None, "e")]), 3, 90).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (7, 3)]
    assert similar_groups(make_docs([]), 3, 90).count() == 0


def test_largest_sets_have_a_band():
    assert jaccard_join.plan_bands(80, 10)[-1].high > 1 << 40


def test_sketch_never_overstates_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 30, 400, 5000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate((one[size // 7:], rng.integers(0, 1 << 63, size // 9, dtype=np.uint64))))
        bits = sum(int(x).bit_count() for x in (jaccard_join.sketch(one) ^ jaccard_join.sketch(other)).view(np.uint64))
        assert bits <= len(np.setxor1d(one, other))


def template_texts(words, documents, rng):
    """Texts that fill the gaps of one template, a few of them in two versions."""
    frame, texts = words(220), []
    for k in range(documents):
        own = list(frame)
        for place in rng.choice(220, 16, replace=False):
            own[place] = f"{k}w{place}"
        texts.append(own)
        if k % 50 == 0:
            texts.append([*own[:-1], f"{k}end"])
    return [(k, " ".join(text)) for k, text in enumerate(texts)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_template_texts_match_brute_force(make_docs, words, monkeypatch, width, percent):
    """Also where entries count as crowded early, so that rare elements decide."""
    rows = template_texts(words, 250, np.random.default_rng(4))
    monkeypatch.setattr(jaccard_join, "CROWDED", 5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(make_docs(rows), width, percent).collect()}
    assert found == brute_force(rows, width, percent)
    assert len({group for _, group in found.values()}) == 250


def test_rare_elements_of_templates_meet_only_in_similar_texts(make_docs, words):
    """The pairs to compare grow with the documents, not with their square."""
    rows = template_texts(words, 3000, np.random.default_rng(4))
    docs = make_docs(rows)
    rare = jaccard_join.rarest_elements(docs, docs.select("doc_id"), 3, 90)
    pairs = rare.groupBy("entry").count().selectExpr("sum(count * (count - 1) / 2) pairs").first().pairs
    assert pairs < 50 * len(rows)
