"""Preference pairs as training text.

Two conversations that begin alike and end differently become one example: the turns they share are
rendered once as the prompt, and what follows in each is a completion made of segments, of which
only the assistant's own words are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, turns``, an array of ``role, text`` in order.

    Repeated rows count once, turns of the same number follow in order of role and text, a null
    number comes first, and rows without a conversation id belong to none. A conversation must
    fit into one row; that is what a training example is.
    """
    entry = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    grouped = turns.filter(F.col(conv_id).isNotNull()).groupBy(conv_id).agg(F.array_sort(F.collect_set(entry)).alias("turns"))
    return grouped.select(conv_id, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """Number of turns, from the first on, that are equal in both conversations (nulls are equal)."""
    places = F.sequence(F.lit(0), F.least(F.size(chosen), F.size(rejected)))
    # The place after the shorter conversation's last turn always differs.
    same = F.transform(places, lambda i: F.get(chosen, i).eqNullSafe(F.get(rejected, i)) & (i < F.least(F.size(chosen), F.size(rejected))))
    return F.array_position(same, False).cast("int") - 1


def _segments(turn: Column) -> Column:
    head = F.concat(F.lit(START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))
    body = F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(END))
    learnt = F.coalesce(turn["role"] == "assistant", F.lit(False))
    return F.array(
        F.struct(head.alias("text"), F.lit(False).alias("learn")),
        F.struct(body.alias("text"), learnt.alias("learn")),
    )


def render(turns: Column) -> Column:
    """All turns as one string."""
    return F.array_join(F.transform(F.flatten(F.transform(turns, _segments)), lambda s: s["text"]), "")


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replaces two conversations by ``prompt`` and their two completions.

    ``chosen`` and ``rejected`` become arrays of segments ``text, learn``: joined, the texts of a
    completion follow the prompt, and ``learn`` marks what counts for the loss. Without a common
    first turn the prompt is empty; of two equal conversations both completions are. A null
    conversation is an empty one, a null role or text an empty string.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    a, b = (F.coalesce(F.col(c), none) for c in (chosen, rejected))
    columns = [F.col(c) for c in pairs.columns if c not in (chosen, rejected, "prompt", "_shared")]
    found = pairs.select(*columns, a.alias("_a"), b.alias("_b")).withColumn("_shared", shared_turns(F.col("_a"), F.col("_b")))

    def completion(turns: str) -> Column:
        rest = F.slice(turns, F.col("_shared") + 1, F.size(turns))
        return F.flatten(F.transform(rest, _segments))

    return found.select(
        *columns,
        render(F.slice("_a", F.lit(1), F.col("_shared"))).alias("prompt"),
        completion("_a").alias(chosen),
        completion("_b").alias(rejected),
    )
