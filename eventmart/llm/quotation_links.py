"""Conversations rebuilt from quotations.

Replies quote what they answer: lines that start with one ``>`` for each level.
Every message is cut into passages, runs of lines of one level between blank
lines. A passage that isn't quoted belongs to its message; its normalised text
is hashed. Quoted passages find their origin by an equal hash. Many messages can
say the same, such as "Thanks!", so an origin should also quote what stands one
level deeper in the quotation. Of the messages that agree in as much of this as
any does, the earliest is the origin. A message answers the origin
of its outermost quotation, and of several origins the one with most matching
text. Following the answers up gives the first message of a conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventmart.llm.tables import stored

MARKER = r"^(?:[ \t]*>)*"


def passages(messages: DataFrame) -> DataFrame:
    """Passages (message_id, level, place, text, hash) of rows (message_id, text)."""
    lines = (messages.select("message_id", F.posexplode(F.split("text", r"\r\n|\r|\n")).alias("line", "text"))
             .withColumn("level", F.regexp_count(F.regexp_extract("text", MARKER, 0), F.lit(">")))
             .withColumn("text", F.rtrim(F.regexp_replace("text", MARKER + r"[ \t]?", "")))
             .withColumn("blank", F.trim("text") == ""))
    in_order = W.partitionBy("message_id").orderBy("line")
    opens = F.coalesce(F.lag("blank").over(in_order) | (F.lag("level").over(in_order) != F.col("level")), F.lit(True))
    placed = lines.withColumn("opens", opens.cast("int")).withColumn("place", F.sum("opens").over(in_order))
    text = F.array_join(F.sort_array(F.collect_list(F.struct("line", "text")))["text"], "\n")
    joined = placed.filter("not blank").groupBy("message_id", "place", "level").agg(text.alias("text"))
    return joined.withColumn("hash", F.sha2(F.lower(F.regexp_replace("text", r"\s+", " ")), 256))


def _with_contexts(parts: DataFrame) -> DataFrame:
    """Passages (message_id, place, level, hash, size), once for each way to name what their writer quoted.

    The ways are, by ``rank``: 0 all deeper levels, 1 the next deeper level, 2 the
    quoted passage right before, 3 nothing. Levels are told from the deepest up,
    which is the same in a message and in quotations of it.
    """
    said = F.array_join(F.sort_array(F.collect_list(F.struct("place", "hash")))["hash"], " ")
    levels = parts.groupBy("message_id", "level").agg(F.sha2(said, 256).alias("said"))
    inward = W.partitionBy("message_id").orderBy(F.desc("level"))
    numbered = levels.withColumn("one", F.xxhash64(F.row_number().over(inward), "said"))
    quoted = numbered.select(
        "message_id", "level", F.lag("said").over(inward).alias("next"),
        F.coalesce(F.bit_xor("one").over(inward.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).cast("string").alias("all"))
    in_order = W.partitionBy("message_id").orderBy("place")
    before = F.when(F.lag("level").over(in_order) == F.col("level") + 1, F.lag("hash").over(in_order))
    ways = [F.struct(F.lit(rank).alias("rank"), context.alias("context"))
            for rank, context in enumerate((F.col("all"), F.col("next"), F.col("before"), F.lit("")))]
    return (parts.select("message_id", "place", "level", "hash", F.length("text").alias("size"), before.alias("before"))
            .join(quoted, ["message_id", "level"])
            .select("message_id", "place", "level", "hash", "size", F.inline(F.array(*ways))).filter("context is not null"))


def answers(parts: DataFrame) -> DataFrame:
    """The message that each quoting message answers: (message_id, parent_id)."""
    named = _with_contexts(parts)
    owners = named.filter("level = 0").groupBy("hash", "rank", "context").agg(F.min("message_id").alias("owner"))
    origin = F.min(F.struct("rank", "owner"))["owner"]
    found = (named.filter("level > 0").join(owners, ["hash", "rank", "context"]).filter("owner < message_id")
             .groupBy("message_id", "place", "level", "size").agg(origin.alias("owner"))
             .groupBy("message_id", "level", "owner").agg(F.sum("size").alias("matched")))
    best = F.min(F.struct("level", (-F.col("matched")).alias("less"), "owner"))
    return found.groupBy("message_id").agg(best["owner"].alias("parent_id"))


def _first_messages(linked: DataFrame) -> DataFrame:
    """Follow (message_id, parent_id) to the top: message_id, conversation_id, depth.

    Each round doubles the distance that a message has looked up, until it has
    reached the top. Parents are earlier than their answers, so there are no circles.
    """
    top = stored(linked.select("message_id", F.coalesce("parent_id", "message_id").alias("conversation_id"),
                               F.col("parent_id").isNotNull().cast("int").alias("depth"),
                               F.col("parent_id").isNull().alias("done")), "conversation-tops")
    while not top.filter("not done").isEmpty():
        above = top.select(F.col("message_id").alias("conversation_id"), F.col("conversation_id").alias("higher"),
                           F.col("depth").alias("more"), F.col("done").alias("ends"))
        moved = (top.filter("not done").join(above, "conversation_id")
                 .select("message_id", F.col("higher").alias("conversation_id"),
                         (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("done")))
        top = stored(top.filter("done").union(moved), "conversation-tops")
    return top.drop("done")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, in the reply order of their conversations.

    ``messages`` has message_id, which grows with time and is unique, and text.
    Returns conversation_id (its first message), depth (answers from there),
    message_id, parent_id (null for the first) and text, sorted by the first
    three. A message whose quotations match nothing earlier starts a
    conversation. Messages with null or empty text, or with quotations only, have
    an empty text; rows without an id are left out. Other columns are ignored.
    """
    messages = messages.filter("message_id is not null").select("message_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = stored(passages(messages), "message-passages")
    own = parts.filter("level = 0").groupBy("message_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("place", "text")))["text"], "\n\n").alias("text"))
    linked = stored(messages.select("message_id").distinct().join(answers(parts), "message_id", "left"), "answers")
    return (_first_messages(linked).join(linked, "message_id").join(own, "message_id", "left")
            .select("conversation_id", "depth", "message_id", "parent_id", F.coalesce("text", F.lit("")).alias("text"))
            .orderBy("conversation_id", "depth", "message_id"))
