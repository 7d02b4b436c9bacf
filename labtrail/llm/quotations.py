"""Rebuild conversations from messages that quote each other.

Quoted lines begin with one mark, ``>``, per level.  Each passage is normalised and
hashed, and finds the message that wrote it first.  The message behind most of
the passages quoted at the first level is the one answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtrail.llm.storage import saved

MARKS = r"^((?:\s*>)*)"
INTRODUCTION = r"(?i)^(on\b.*\bwrote|.* schrieb|.* a écrit|.* escribió)\s*:\s*$"


def level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), r"\s", ""))


def passage_hash(line: Column) -> Column:
    """A hash of the line without quote marks, case and differences of white space; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def own_text(text: Column) -> Column:
    """The text without quoted lines and the lines that introduce them."""
    lines = F.filter(F.split(text, "\n"), lambda x: (level(x) == 0) & ~x.rlike(INTRODUCTION))
    return F.trim(F.array_join(lines, "\n"), F.lit(" \n\r\t"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Who answers whom in ``messages`` (conv_id, turn, text): one row per message.

    Returns conv_id, turn, parent_turn (the message answered, null for none),
    root_turn (where its exchange began), depth (answers since then), quoted_levels (the
    deepest level quoted) and text, without quotes.  Ordered by conv_id, root_turn,
    depth and turn, each answer follows what it answers.

    A quoted passage belongs to the earliest message of the conversation that wrote
    it; only earlier messages can be answered, and of equals the latest is.  Null
    texts are empty, messages without conv_id or turn are left out, and of
    repeated (conv_id, turn) the greatest text counts.
    """
    rows = saved(
        messages.filter("conv_id is not null and turn is not null")
        .groupBy("conv_id", "turn").agg(F.coalesce(F.max("text"), F.lit("")).alias("text")), "messages")
    lines = rows.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("_line")).select(
        "conv_id", "turn", level(F.col("_line")).alias("level"), passage_hash(F.col("_line")).alias("passage")).filter("passage is not null")
    written = lines.filter("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("source_turn"))
    parents = (
        lines.filter("level = 1").join(written, ["conv_id", "passage"]).filter("source_turn < turn")
        .groupBy("conv_id", "turn", "source_turn").count()
        .groupBy("conv_id", "turn").agg(F.max_by("source_turn", F.struct("count", "source_turn")).alias("parent_turn"))
    )
    deepest = F.array_max(F.transform(F.split("text", "\n"), level))
    linked = rows.join(parents, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "parent_turn", deepest.alias("quoted_levels"), own_text(F.col("text")).alias("text"))
    linked = saved(linked, "linked")

    # each round doubles how far up the messages look that have not reached a beginning
    first = F.col("parent_turn").isNull()
    above = linked.select("conv_id", "turn", F.coalesce("parent_turn", "turn").alias("root_turn"),
                          F.when(first, 0).otherwise(1).cast("long").alias("depth"), first.alias("found"))
    while True:
        above = saved(above, "above")
        if above.filter("not found").isEmpty():
            break
        upper = above.select("conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("_root"),
                             F.col("depth").alias("_more"), F.col("found").alias("_found"))
        moved = above.filter("not found").join(upper, ["conv_id", "root_turn"]).select(
            "conv_id", "turn", F.col("_root").alias("root_turn"), (F.col("depth") + F.col("_more")).alias("depth"), F.col("_found").alias("found"))
        above = above.filter("found").unionByName(moved)
    return linked.join(above, ["conv_id", "turn"]).select(
        "conv_id", "turn", "parent_turn", "root_turn", "depth", "quoted_levels", "text")
