"""Identity stitching: browser and app ids grouped into persons through
shared signed-in user ids, directly or through chains.

Persons are connected components of the bipartite graph (visitor id) —
(user id). Each visitor id starts labelled with itself; every round passes
the smallest label from visitor ids to their user ids and back, then
lets every label jump to its own label's label (pointer jumping), which
shortens long chains geometrically instead of one hop per round. The loop
stops when no label changes; at that point every visitor id of a person
holds the person's smallest id. A round is partially aggregated
``groupBy(min)`` steps and joins on one-row-per-id tables, so a user id
shared by many browsers is pre-aggregated on the map side. Labels are
checkpointed every round to cut the lineage; there is no round limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.plans.runtime import checkpoint_root


def _edges(*raws: DataFrame) -> DataFrame:
    frames = [r.filter(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
              .select("user_pseudo_id", "user_id") for r in raws]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _nodes(*raws: DataFrame) -> DataFrame:
    frames = [r.filter(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id") for r in raws]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def connected_persons(*raws: DataFrame) -> DataFrame:
    """One row per visitor id: the smallest visitor id of its person
    (``person_id``) and the number of visitor ids of that person (``ids``)."""
    spark = raws[0].sparkSession
    checkpoint_root(spark)
    edges = _edges(*raws).checkpoint()
    labels = _nodes(*raws).select("user_pseudo_id", F.col("user_pseudo_id").alias("label")).checkpoint()
    while True:
        user_label = (edges.join(labels, "user_pseudo_id")
                      .groupBy("user_id").agg(F.min("label").alias("ulabel")))
        offered = (edges.join(user_label, "user_id")
                   .groupBy("user_pseudo_id").agg(F.min("ulabel").alias("offer")))
        propagated = (labels.join(offered, "user_pseudo_id", "left")
                      .select("user_pseudo_id", F.col("label").alias("old"),
                              F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = propagated.select(F.col("user_pseudo_id").alias("_id"), F.col("label").alias("_hop"))
        updated = (propagated.join(hop, propagated["label"] == hop["_id"], "left")
                   .select("user_pseudo_id", F.least("label", F.coalesce("_hop", "label")).alias("label"),
                           "old")
                   .withColumn("changed", F.col("label") < F.col("old"))
                   .drop("old")
                   .checkpoint())
        labels = updated.select("user_pseudo_id", "label")
        if updated.filter("changed").limit(1).count() == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("ids"))
    return labels.join(sizes, "label").select(
        "user_pseudo_id", F.col("label").alias("person_id"), "ids")
