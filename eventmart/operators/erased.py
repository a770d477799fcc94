"""Persons who asked for erasure: who they are in the events, and events without them.

The list of erased ids has one row for each id: its ``kind``, which is the
column that holds it, and the ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.identity import connected_persons
from eventmart.plans.runtime import path_exists

KINDS = ["user_pseudo_id", "user_id"]
ERASED = "kind string, id string"


def read_erased(spark: SparkSession, path: str) -> DataFrame:
    """The list of erased ids at ``path``, empty if there is none yet."""
    return spark.read.schema(ERASED).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ERASED)


def ids_to_erase(ev: DataFrame, requests: DataFrame) -> DataFrame:
    """All ids of the persons behind ``requests`` (user_id).

    A request covers every browser and app of a person, also those that the
    person never signed in with, as far as shared user ids link them.
    """
    requests = requests.select("user_id").filter("user_id IS NOT NULL").distinct()
    persons = connected_persons(ev.select("user_pseudo_id", "user_id"))
    asked = ev.join(requests, "user_id", "left_semi").select("user_pseudo_id").distinct()
    covered = persons.join(persons.join(asked, "user_pseudo_id", "left_semi").select("person_id").distinct(), "person_id", "left_semi")
    return covered.select(F.lit("user_pseudo_id").alias("kind"), F.col("user_pseudo_id").alias("id")).union(
        requests.select(F.lit("user_id"), "user_id"))


def without_erased(ev: DataFrame, erased: DataFrame) -> DataFrame:
    """``ev`` without the rows that hold an erased id in the column of its kind.

    Events of visitors who aren't signed in have no user id to look up, so they skip that join.
    """
    def kept(rows: DataFrame, kind: str) -> DataFrame:
        return rows.join(erased.filter(F.col("kind") == kind).select(F.col("id").alias(kind)), kind, "left_anti").select(*ev.columns)

    signed_in = kept(ev.filter("user_id IS NOT NULL"), "user_id")
    return kept(signed_in.unionByName(ev.filter("user_id IS NULL")), "user_pseudo_id")
