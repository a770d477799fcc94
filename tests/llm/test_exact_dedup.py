import re
from collections import Counter

from eventmart.llm.exact_dedup import drop_exact_copies, exact_groups


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_groups_match_brute_force(odd_documents):
    rows = odd_documents.select("doc_id", "text").collect()
    best, sizes = {}, Counter(bare(r.text) for r in rows)
    for r in rows:
        key = (-len(r.text or ""), r.doc_id)
        best[bare(r.text)] = min(best.get(bare(r.text), key), key)
    texts = {r.doc_id: bare(r.text) for r in rows}
    found = exact_groups(odd_documents).collect()
    assert len(found) == len(rows)
    for r in found:
        own = texts[r.doc_id]
        assert (r.keep_id, r.group_size, r.kept) == (best[own][1], sizes[own], best[own][1] == r.doc_id)


def test_white_space_length_and_ties(make_docs):
    docs = make_docs([(1, "a b"), (2, "a  b"), (3, "ab"), (4, "a\t\vb"), (5, None), (6, ""), (7, " "), (8, "a b"), (None, "ab")])
    keep = {r.doc_id: r.keep_id for r in exact_groups(docs).collect()}
    assert keep == {1: 2, 2: 2, 3: 2, 4: 2, 5: 7, 6: 7, 7: 7, 8: 8, None: 2}


def test_copies_are_dropped_once(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (2, "ab"), (3, "c"), (None, "d"), (None, "d"), (None, "e")])
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "d"), (0, "e"), (1, "a b"), (3, "c")]


def test_empty_table(make_docs):
    assert exact_groups(make_docs([])).count() == 0
    assert drop_exact_copies(make_docs([])).count() == 0
