import math

import pytest

from eventmart.llm import pieces
from eventmart.llm.pieces import Codec, Vocabulary, decode_documents, encode_documents, load_vocabulary

# Texts with line breaks, the space mark itself, other scripts and long runs.
TEXTS = ["", " ", "a", "  two  spaces ", "line\n\nbreak\r\n\ttab", "▁ ▁x▁", "日本 \U0001F600 \x00", "ab" * 3000, "x " * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(pieces.default_vocabulary_path())


def test_exact_round_trip(make_docs, vocabulary, odd_documents):
    docs = make_docs([(k, t) for k, t in enumerate(TEXTS)] + [(None, None)])
    encoded = encode_documents(docs, vocabulary)
    decoded = decode_documents(encoded, vocabulary).collect()
    assert [r.text for r in decoded] == [*TEXTS, None]
    assert decoded[-1].token_ids is None and decoded[0].token_ids == []
    assert all(r.n_tokens == len(r.token_ids or []) for r in decoded)
    own = {r.doc_id: r.text for r in odd_documents.collect()}
    assert {r.doc_id: r.text for r in decode_documents(encode_documents(odd_documents, vocabulary), vocabulary).collect()} == own
    assert encode_documents(make_docs([]), vocabulary).count() == 0


def test_best_path_matches_brute_force():
    scores = {"▁": -2.0, "a": -3.0, "b": -3.1, "ab": -4.0, "ba": -4.5, "aba": -6.9, "▁a": -4.2, "bb": -9.0}
    codec = Codec(Vocabulary({p: (300 + k, s) for k, (p, s) in enumerate(scores.items())}, tuple(range(256))))

    def best(text):
        if not text:
            return 0.0
        options = [scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores]
        return max([*options, codec.penalty + best(text[1:]) if text[0] not in scores else -math.inf])

    by_id = {300 + k: s for k, s in enumerate(scores.values())}
    for text in ("▁ababba", "abbaabab", "▁bcab", "cc", "aabéba"):
        ids = codec.encode(text.lstrip("▁")) if text[0] == "▁" else None
        import numpy as np
        found = np.frombuffer(codec.best_path(text), np.int32)
        unknown = sum(c not in scores for c in text)
        assert sum(by_id.get(i, 0.0) for i in found) + unknown * codec.penalty == pytest.approx(best(text))
        assert ids is None or ids.tolist() == found.tolist()
