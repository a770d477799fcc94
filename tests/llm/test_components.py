from eventmart.llm.components import components


def test_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 60)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 61)}, **{k: 100 for k in range(100, 140)}}


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
