"""Preference examples from pairs of conversations: one shared prompt and two completions.

The turns that the chosen and the rejected conversation begin with in common are written
once, as the prompt. What follows is the pair of completions, cut into segments that say
whether a model should learn from them: only the assistant's own words count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """Turns of each conversation in order, repeated rows once."""
    rows = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t")
    ).distinct()
    said = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(said.alias(name))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n"))


END = "<|im_end|>\n"


def _segments(turns: Column) -> Column:
    """Header and words of each turn; only the assistant's words and their end are learned."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(t["text"], F.lit(END)).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")),
    )))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of two tables (conv_id, turn, role, text) by conv_id.

    Returns ``conv_id``, ``n_shared`` turns, ``prompt`` and the segments (``text``,
    ``learned``) of ``chosen`` and ``rejected``. Prompt and segments in a row are the whole
    conversation.

    Null roles and texts count as empty. Repeated rows count once; different turns with one
    number follow each other by role and text, those with a null number come first. Where
    one conversation is the start of the other, its completion is empty. Conversations that
    only one table has, or with a null conv_id, have no pair and are left out.
    """
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    same = F.zip_with("good", "bad", lambda a, b: a.eqNullSafe(b))
    first_other = F.array_position(same, F.lit(False))
    pairs = pairs.withColumn("n_shared", F.when(first_other > 0, first_other - 1).otherwise(F.size("good")).cast("int"))
    rest = lambda turns: F.slice(turns, F.col("n_shared") + 1, F.greatest(F.size(turns) - F.col("n_shared"), F.lit(0)))
    prompt = F.transform(F.slice("good", F.lit(1), F.col("n_shared")), lambda t: F.concat(_header(t), t["text"], F.lit(END)))
    return pairs.select(
        "conv_id", "n_shared", F.array_join(prompt, "").alias("prompt"),
        _segments(rest(F.col("good"))).alias("chosen"), _segments(rest(F.col("bad"))).alias("rejected"),
    )
