"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: (node, label).

    Each round a node takes the smallest label around it and then that label's
    own label, so long chains shrink by halves. Rounds go on until nothing
    changes. Labels are written after each round; a hub's links are reduced
    before they are shuffled by node.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        after = (labels.join(hop, "label").join(near, "node")
                 .select("node", F.least("hop", "near").alias("label"), F.col("label").alias("old")))
        after = stored(after, "labels")
        labels = after.select("node", "label")
        if after.filter("label < old").isEmpty():
            return labels
