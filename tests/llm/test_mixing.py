import random

import pytest

from eventmart.llm.mixing import cyclic_weights, mix, mixed_documents, source_targets, tempered_weights


def cyclic(sources):
    return cyclic_weights(sources, (3, 1, 2))


def test_targets_stop_at_the_limit_and_share_the_rest(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, None: 50, "z": 0}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(cyclic(table), 1.5, 2).collect()}
    # Weights by name: a 3, b 1, c 2, z 3, null 1. Words to give: 1740. a, null, z and b reach twice their size.
    assert found == {"a": 20, "b": 200, None: 100, "z": 0, "c": pytest.approx(1740 - 320)}


def test_mix_comes_near_its_targets_and_repeats(make_docs, words):
    docs = make_docs([(k, " ".join(words(5 + k % 90)), None, f"s{k % 3}") for k in range(600)])
    first = mix(docs, cyclic, 1.5, 2).collect()
    taken, target = {}, {}
    for r in first:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 2
    for source in target:
        assert taken[source] == pytest.approx(target[source], rel=0.03)
    again = mix(docs.repartition(7), cyclic, 1.5, 2).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in first}


def test_mixed_documents_keep_columns_and_every_row(make_docs):
    docs = make_docs([(1, "a b", None, "s"), (2, None, None, None), (3, "", "en", "t"), (None, "c", None, "t")])
    mixed = mixed_documents(docs, tempered_weights(0.5), 0.5, 1, always=1)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {1, 2, 3, None}
    assert mixed_documents(make_docs([]), tempered_weights(0.5), 0.5, 1).count() == 0


def test_mixed_documents_come_near_the_targets(make_docs):
    """Two sources of equal documents: the small one gets the greater share of what comes on top."""
    docs = make_docs([(k, f"word {k}", None, "small" if k < 400 else "large") for k in range(4000)])
    mixed = mixed_documents(docs, tempered_weights(0.5), 0.25, 1, always=1)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 1000 documents on top, by weights 1 to 3; 250 of them small.
    assert counts["small"] == pytest.approx(650, abs=50)
    assert counts["large"] == pytest.approx(3600 + 750, abs=100)
    assert sorted(map(tuple, mixed.collect())) == sorted(map(tuple, mixed_documents(docs.repartition(5), tempered_weights(0.5), 0.25, 1, always=1).collect()))


def test_targets_match_plain_python(spark):
    """Shares are dealt out by weight, again and again, until no source is above its limit."""
    rng = random.Random(2)
    for _ in range(4):
        sizes = {f"s{k:02}": rng.choice((0, 1, rng.randint(2, 100), rng.randint(1000, 90_000))) for k in range(rng.randint(1, 12))}
        weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes))}
        want, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
        while open_sources:
            share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
            full = {s for s in open_sources if share[s] > 2 * sizes[s]}
            want |= {s: 2 * sizes[s] for s in full} if full else share
            left -= sum(2 * sizes[s] for s in full)
            open_sources = open_sources - full if full else set()
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: r.target for r in source_targets(cyclic(table), 1.5, 2).collect()} == pytest.approx(want)
