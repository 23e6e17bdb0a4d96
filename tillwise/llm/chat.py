"""Chat training examples seen from every speaker's side.

Each conversation is rendered once per speaker: that speaker's turns become the assistant's,
the others' become those of users with their names, and a mask marks the assistant's text as
what a model should learn to write.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 1000, system: str = "system") -> DataFrame:
    """One row for each conversation, speaker and part, from turns(conv_id, turn, role, text).

    Returns conv_id, part, perspective, rendered (the whole text), messages (role, name,
    content) and learn_spans (start, length): the stretches of `rendered`, from 0 and in code
    points, that the assistant wrote, each with its end mark.

    Speakers are the distinct roles other than `system`, whose turns stay instructions in
    every rendering. Conversations longer than `turns_per_part` turn numbers are cut there
    into parts 0, 1, ..., so that no row grows without bound; each part is rendered for all
    speakers of the conversation. Turns are ordered by number, then role, then text, so ties
    have one order; repeated rows are repeated turns. A null text is an empty one, a null role
    is the speaker "unknown", a null turn comes first. Rows without a conv_id form one
    conversation. One that has only system turns has no speaker, hence no row. Markers inside
    a text are broken up with a space, so that no text can pose as a turn. Other columns are
    ignored."""
    spoken = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1|>")
    said = turns.select(
        "conv_id",
        F.floor(F.coalesce(F.col("turn"), F.lit(0)) / turns_per_part).alias("part"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        spoken.alias("text"),
    )
    speakers = said.where(F.col("role") != system).groupBy("conv_id").agg(F.sort_array(F.collect_set("role")).alias("speakers"))
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    seen = parts.join(speakers.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id", "part", "turns", F.explode("speakers").alias("perspective")
    )

    def message(t):
        role = F.when(t.role == system, system).when(t.role == F.col("perspective"), "assistant").otherwise("user")
        return F.struct(role.alias("role"), F.when(role == "user", t.role).alias("name"), t.text.alias("content"))

    def head(m):
        return F.concat(F.lit(START), m.role, F.coalesce(F.concat(F.lit(" name="), m["name"]), F.lit("")), F.lit("\n"))

    def advance(state, m):
        start = state.at + F.length(head(m))
        length = F.length(m.content) + len(END)
        span = F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"))
        return F.struct(
            (start + length + 1).cast("long").alias("at"),
            F.when(m.role == "assistant", F.concat(state.spans, F.array(span))).otherwise(state.spans).alias("spans"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    return seen.select("conv_id", "part", "perspective", F.transform("turns", message).alias("messages")).select(
        "conv_id",
        "part",
        "perspective",
        F.array_join(F.transform("messages", lambda m: F.concat(head(m), m.content, F.lit(END + "\n"))), "").alias("rendered"),
        "messages",
        F.aggregate("messages", nothing, advance, lambda state: state.spans).alias("learn_spans"),
    )
