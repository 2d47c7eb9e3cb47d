"""Training text from preferred and rejected conversations.

Both conversations of a pair begin with the same turns. These are rendered once, as
the prompt; what follows is rendered for each side as its completion, with a mask that
says which text to learn from. The result is one row per turn, so a conversation
of any length stays spread out; its parts, in order of ``turn``, make up the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROMPT, CHOSEN, REJECTED = "prompt", "chosen", "rejected"


def _escaped(text: str) -> Column:
    """Text in which nothing reads as a marker: ``<|`` becomes ``<\\|``, and so on, so that
    taking one backslash away again gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _turns(side: DataFrame) -> DataFrame:
    return side.filter("conv_id is not null and turn is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))


def format_preferences(chosen: DataFrame, rejected: DataFrame,
                       learn_from: str = "assistant") -> DataFrame:
    """``conv_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``text``, ``learn`` and
    ``learn_start``.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Only completions of the
    role ``learn_from`` are marked to learn from, beginning with the character ``learn_start``
    after the turn's header. Markers inside a role or text are escaped. A missing role is that of a user, a null
    text is empty, and rows without a conversation or turn are left out. If a turn is
    repeated, all its rows must agree to belong to the prompt. Equal conversations are
    all prompt; one without a partner is all completion.
    """
    sides = _turns(chosen).withColumn("side", F.lit(CHOSEN)).union(
        _turns(rejected).withColumn("side", F.lit(REJECTED)))
    content = F.xxhash64("role", "text").cast("decimal(38,0)")
    sign = F.when(F.col("side") == CHOSEN, 1).otherwise(-1)
    # Equal turns cancel out, however many rows a turn has.
    split = (
        sides.groupBy("conv_id", "turn").agg(F.sum(content * sign).alias("difference"))
        .groupBy("conv_id").agg(F.min(F.when(F.col("difference") != 0, F.col("turn"))).alias("split"))
    )
    shared = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    header = F.concat(F.lit("<|"), _escaped("role"), F.lit("|>\n"))
    learn = ~shared & (F.col("role") == learn_from)
    return (
        sides.join(split, "conv_id")
        .filter(~shared | (F.col("side") == CHOSEN))
        .select(
            "conv_id", F.when(shared, PROMPT).otherwise(F.col("side")).alias("part"), "turn",
            F.concat(header, _escaped("text"), F.lit("<|end|>\n")).alias("text"),
            learn.alias("learn"), F.when(learn, F.length(header)).alias("learn_start"))
    )
