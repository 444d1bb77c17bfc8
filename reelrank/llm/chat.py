"""Render dialogues from the perspective of each participant, for training.

From one conversation of several speakers come as many training texts: in
each, one participant is the assistant, all others are users with their name,
and only what the assistant says is to be learned. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.tables import materialise

SYSTEM = "system"
END = "<|end|>\n"
# Turns rendered into one row; longer conversations go on in the next part.
TURNS_PER_PART = 256
# Numbers of turns that have none start here.
LOOSE = 2 ** 50


def _plain(text: Column) -> Column:
    """Text that cannot pass for a marker: ``<|`` gets a space."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def render_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                        role: str = "role", text: str = "text",
                        turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per conversation, participant and part: ``conv_id, speaker, part, text, learned``.

    ``text`` is the rendered dialogue; ``learned`` lists the character ranges
    (``start`` from 0, ``end`` exclusive) that the speaker says, end marker
    included. Every role but ``system`` is a participant. Turns stand in order,
    turns with one number by role and text; a row that repeats another one's
    number, role and text is said once. Turns without a number are all kept: they
    come last, in parts of their own. A null role is a user without a name and no
    participant; a null text is an empty turn. Rows without a conversation id
    form one conversation of loose turns. Parts of a conversation join up to
    the whole. Other columns are left out, and an empty table gives an empty one.
    """
    said = turns.select(
        F.col(f"`{conversation}`").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.col(f"`{role}`").alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    speakers = materialise(
        said.filter(F.col("role") != SYSTEM)
        .select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct(),
        "chat-speakers")
    # Loose turns are numbered as they are written, so that parts stay small whoever they belong to.
    numbered = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    loose = materialise(said.filter(~numbered).orderBy("conv_id", F.xxhash64("role", "text"))
                        .withColumn("turn", F.monotonically_increasing_id() + LOOSE), "chat-loose-turns")
    parts = said.filter(numbered).distinct().union(loose) \
        .groupBy("conv_id", F.floor(F.col("turn") / turns_per_part).alias("part")) \
        .agg(F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), "text"))).alias("turns"))

    def segment(t: Column) -> Column:
        own = t["role"] == F.col("speaker")
        head = F.when(own, "<|assistant|>\n").when(t["role"] == SYSTEM, "<|system|>\n") \
            .when(t["role"] == "", "<|user|>\n") \
            .otherwise(F.concat(F.lit("<|user name="), _plain(t["role"]), F.lit("|>\n")))
        return F.struct(head.alias("head"), F.concat(_plain(t["text"]), F.lit(END)).alias("body"),
                        own.alias("own"))

    def add(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["head"])
        end = start + F.length(s["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["own"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>")
                       .alias("spans"))
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("segments", F.transform("turns", segment))
        .select("conv_id", "speaker", "part",
                F.array_join(F.transform("segments", lambda s: F.concat(s["head"], s["body"])), "")
                .alias("text"),
                F.aggregate("segments", nothing, add, lambda s: s["spans"]).alias("learned")))
