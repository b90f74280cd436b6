"""Chat rendering from every participant's point of view, in built-in Spark functions only.

Each speaker of a conversation is the assistant once. The others are then
users with their names, and only the assistant's words are marked for
training. System turns stay system turns and belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasemill.sources.tables import read_table

PART_TURNS = 256
LAST_PART = (1 << 63) - 1
SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """(conv_id, part, speaker, n_turns, dialogue, mask), one row for each part and speaker of a conversation.

    turns has conv_id, turn, role and text; other columns are ignored. A part
    holds the turns of 256 consecutive numbers, so a conversation of any length
    is spread over many rows. dialogue is the rendered text, and mask lists the
    [start, end) character ranges of the assistant's words and end marks in it.

    Every speaker has a row for every part, also for those without a word of
    theirs. A speaker's whole dialogue is that of the parts in ascending order,
    joined by line feeds; each part's mask moves by what stands before it.

    Rows that are equal count once. Turns of equal number come by role and text,
    those without a number last, in a part of their own. Rows without a conversation are left out; a
    null role is called unknown, a null text is empty. Marks inside a text or
    a name are broken up by a space, so they can't pass for turns.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(LAST_PART)).alias("part"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"),
    )
    order = F.struct("unnumbered", "turn", "role", "text")
    parts = rows.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(order)).alias("turns"))
    speakers = rows.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("speaker")).distinct()
    views = parts.join(speakers, "conv_id")

    def head(turn: Column) -> Column:
        name = F.replace(F.translate(turn["role"], "\r\n", "  "), F.lit("<|"), F.lit("< |"))
        user = F.concat(F.lit("<|start|>user name="), name, F.lit("\n"))
        named = F.when(turn["role"] == SYSTEM, F.lit("<|start|>system\n")).otherwise(user)
        return F.when(turn["role"] == F.col("speaker"), F.lit("<|start|>assistant\n")).otherwise(named)

    def rendered(turn: Column) -> Column:
        body = F.concat(turn["text"], F.lit("<|end|>"))
        return F.struct(head(turn).alias("head"), body.alias("body"), (turn["role"] == F.col("speaker")).alias("own"))

    views = views.withColumn("pieces", F.transform("turns", rendered))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        own = F.concat(done["mask"], F.array(F.array(start, end)))
        return F.struct((end + 1).alias("at"), F.when(piece["own"], own).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("mask"))
    return views.select(
        "conv_id",
        "part",
        "speaker",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n").alias("dialogue"),
        F.aggregate("pieces", nothing, step)["mask"].alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered for each of its speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
