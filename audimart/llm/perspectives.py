"""Training dialogues from conversations of any number of parties, one per participant.

Each participant gets a rendering of the whole dialogue in which their own
turns are the assistant's and everybody else is a named user. Loss masks
follow: only what the participant says counts, not the frame around it nor
what others say. Turns are rendered as rows, so a conversation of any length
is spread over tasks; in order of ``turn`` a rendering's texts join to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Speakers that give instructions and take no part.
INSTRUCTORS = ("system",)


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    instructors: tuple[str, ...] = INSTRUCTORS,
) -> DataFrame:
    """Every turn of every dialogue as seen by each participant.

    Returns ``conversation, perspective, turn, role, rendered, learn_from,
    learn_to``: the characters of ``rendered`` from ``learn_from`` up to
    ``learn_to`` count for training (none where the two are equal). A null
    speaker takes part as ``unknown``; a null text is empty; rows without a
    conversation form one of their own. Repeated rows are rendered as often as
    they stand. Frame marks inside names and texts lose their bars, so that
    nobody can speak for another. A dialogue without participants has no rows.
    """

    def plain(column) -> F.Column:
        return F.replace(F.replace(column, F.lit(START), F.lit("<im_start>")), F.lit(END), F.lit("<im_end>"))

    said = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        plain(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("text"),
    )
    people = said.where(~F.col("speaker").isin(*instructors)).select(F.col("conversation").alias("place"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(own, "assistant").when(F.col("speaker").isin(*instructors), "system").otherwise("user")
    name = F.when(F.col("seen_as") == "user", F.concat(F.lit(" name="), F.regexp_replace(plain(F.col("speaker")), r"\s+", "_"))).otherwise("")
    head = F.concat(F.lit(START), F.col("seen_as"), name, F.lit("\n"))
    seen = said.join(people, said["conversation"].eqNullSafe(people["place"])).withColumn("seen_as", role).withColumn("head", head)
    learn_from = F.length("head")
    return seen.select(
        "conversation",
        "perspective",
        "turn",
        F.col("seen_as").alias("role"),
        F.concat("head", "text", F.lit(f"{END}\n")).alias("rendered"),
        learn_from.alias("learn_from"),
        # The end mark is learnt too, so that the participant knows when to stop.
        F.when(own, learn_from + F.length("text") + len(END)).otherwise(learn_from).alias("learn_to"),
    )
