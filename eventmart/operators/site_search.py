"""What visitors search for on the site, and whether they went on to buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import extract_param
from eventmart.operators.flatten import flatten_events

SEARCH_EVENT = "view_search_results"
SESSION = ["user_pseudo_id", "session_id"]


def normal_term(term: Column) -> Column:
    """A search term in lower case with single spaces; NULL if blank. Accents stay."""
    text = F.trim(F.regexp_replace(F.lower(term), r"(?U)\s+", " "))
    return F.when(text != "", text)


def site_search_terms(web: DataFrame, app: DataFrame, streams: DataFrame) -> DataFrame:
    """Per search term: searches, visitors, sessions, and sessions with a
    positive-revenue event at or after their first search for the term.

    Reads the exports rather than curated events, which lack the term and keep
    whole seconds only. Searches are counted per term and session before they
    meet the sessions' last purchases.
    """
    raw = {"search_term": normal_term(extract_param("event_params", "search_term")), "micros": F.col("event_timestamp")}
    ev = flatten_events(web, streams, extra=raw).unionByName(flatten_events(app, streams, extra=raw))
    searches = (ev.filter((F.col("event_name") == SEARCH_EVENT) & F.col("search_term").isNotNull())
                .groupBy("search_term", *SESSION)
                .agg(F.count(F.lit(1)).alias("rows"), F.min("micros").alias("first_search")))
    purchases = (ev.filter((F.col("purchase_revenue_usd") > 0) & F.col("user_pseudo_id").isNotNull()
                           & F.col("session_id").isNotNull())
                 .groupBy(*SESSION).agg(F.max("micros").alias("last_purchase")))
    known = F.col("user_pseudo_id").isNotNull() & F.col("session_id").isNotNull()
    return searches.join(purchases, SESSION, "left").groupBy("search_term").agg(
        F.sum("rows").alias("searches"),
        F.count_distinct("user_pseudo_id").alias("visitors"),
        F.count_if(known).alias("sessions"),
        F.count_if(F.col("last_purchase") >= F.col("first_search")).alias("purchasing_sessions"))
