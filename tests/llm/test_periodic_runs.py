import hashlib
import random

import numpy as np
import pytest

from eventmart.llm.periodic_runs import collapsed, describe_runs, find_runs, frequent_segments, runs_of


def brute_force(words):
    """Every run, from the definition: all stretches of every period."""
    runs = set()
    for period in range(1, len(words) // 4 + 1):
        for start in range(len(words) - period):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start < max(6, 4 * period) or start and words[start - 1] == words[start - 1 + period]:
                continue
            if all(any(words[i] != words[i + q] for i in range(start, end - q)) for q in range(1, period)):
                runs.add((start, end - start, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefgh"])
def test_matches_brute_force(letters):
    rng = random.Random(letters)
    for _ in range(150):
        text = []
        while len(text) < rng.randint(1, 120):
            piece = rng.choices(letters, k=rng.randint(1, 7))
            text += piece * rng.choice([1, 1, 2, 4, 5, 9])
        words = [w.encode() for w in text]
        assert runs_of(words) == brute_force(words)


def test_rare_words_split_segments():
    numbers = np.array([0, 1] * 4 + [9] + [0, 2] * 5)
    assert frequent_segments(numbers) == [(0, 8), (9, 19)]
    assert frequent_segments(np.arange(50)) == []


def test_long_texts_with_many_lags(words):
    passage = [w.encode() for w in words(5000, 1)]
    text = passage * 6
    assert runs_of(text) == [(0, 30_000, 5000)]
    assert collapsed(text, runs_of(text)) == b" ".join(passage)
    assert runs_of([b"x"] * 300_000) == [(0, 300_000, 1)]


def test_odd_rows(make_docs):
    docs = make_docs([(1, None), (2, ""), (3, " \t "), (4, "a b " * 4), (4, "a b " * 4), (5, "A a " * 2 + "a\x0ba " * 3 + "é"), (None, "x")])
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.without_repeats) for r in find_runs(docs, ["doc_id"]).collect()]
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 8, 2)], "a b"), (4, [(0, 8, 2)], "a b"),
                     (5, [(3, 7, 1)], "A a A a é"), (None, [], "x")]
    assert find_runs(docs.limit(0), ["doc_id"]).count() == 0


def test_description_names_the_longest_run(make_docs):
    rows = describe_runs(make_docs([(1, "a a a a a a x b b b b b b y"), (2, "plain")])).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[0]) == (1, 2, 0, 6, 1, 6000, digest("0,6,1\n7,6,1\n"), digest("a x b y"))
    assert tuple(rows[1]) == (2, 0, None, None, None, None, digest(""), digest("plain"))
