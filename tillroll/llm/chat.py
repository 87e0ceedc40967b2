"""Chat formatting by perspective: every participant of a dialogue in turn becomes the assistant.

A dialogue between n participants gives n training texts.  In each, the turns of one
participant are those of the assistant and are trained on; all others are users who carry
their names.  System turns stay system turns in every perspective.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SYSTEM = "system"
UNKNOWN = "unknown"
TURNS = 64


def _segments(turn: Column, assistant: Column) -> Column:
    """A turn as its header, which is never trained on, and its body."""
    own = turn["speaker"] == assistant
    header = (
        F.when(own, F.lit("<|im_start|>assistant\n"))
        .when(turn["speaker"] == SYSTEM, F.lit("<|im_start|>system\n"))
        .otherwise(F.concat(F.lit("<|im_start|>user name="), turn["speaker"], F.lit("\n")))
    )
    return F.array(
        F.struct(header.alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(turn["text"], F.lit("<|im_end|>\n")).alias("text"), own.alias("train")),
    )


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    turns_each: int = TURNS,
) -> DataFrame:
    """(conv_id, assistant, part, segments, text): each dialogue as each of its participants sees it.

    text is the rendered dialogue; segments hold the same text in pieces, each marked whether
    to train on it.  A long dialogue comes in consecutive parts of ``turns_each`` turn numbers,
    so no task holds a whole one.  Each later part opens with the latest system turn before it, so
    the assistant never answers without its instructions.  Exact repeats of a turn count once; different turns of one
    number follow each other by speaker and text.  A null speaker is called ``unknown``, a null
    text is empty, turns without a number come first, in a part without one, and turns without a conversation id
    are left out, as are dialogues of system turns only.
    """
    clean = turns.filter(F.col(conversation_col).isNotNull()).select(
        F.col(conversation_col).alias("conv_id"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col), F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    speakers = clean.filter(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("assistant")).distinct()
    clean = clean.withColumn("part", F.floor(F.col("turn") / turns_each))
    turn = F.struct("turn", "speaker", "text")
    parts = clean.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    earlier = Window.partitionBy("conv_id").orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    rules = (  # one turn a part at most
        clean.groupBy("conv_id", "part")
        .agg(F.max(F.when(F.col("speaker") == SYSTEM, turn)).alias("rule"))
        .select(F.col("conv_id").alias("of"), F.col("part").alias("at"), F.last("rule", ignorenulls=True).over(earlier).alias("rule"))
        .where("rule IS NOT NULL")
    )
    parts = parts.join(rules, (parts["conv_id"] == rules["of"]) & parts["part"].eqNullSafe(rules["at"]), "left").select(
        "conv_id", "part", F.when(F.col("rule").isNull(), F.col("turns")).otherwise(F.concat(F.array("rule"), "turns")).alias("turns")
    )
    seen = parts.join(speakers, "conv_id")
    segments = F.flatten(F.transform("turns", lambda turn: _segments(turn, F.col("assistant"))))
    return seen.select("conv_id", "assistant", "part", segments.alias("segments")).withColumn(
        "text", F.array_join(F.transform("segments", lambda s: s["text"]), "")
    )
