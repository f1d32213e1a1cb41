"""The prefix trie of all conversations, built by halving their depth.

Serving or training on conversations that begin alike repeats the same turns. The trie tells which
openings are shared, by how many conversations, and how many words need not be processed again.

Sequences are cut at half of their greatest length. A cut prefix gets a name; equal prefixes become one
sequence of the upper trie, and what follows a cut belongs to the forest below its name. Upper and lower
parts are then cut in half again, all in one step, until every part is a single turn: a node. Totals
take the way back: those of the trees below a cut are grafted onto the cut and the nodes above it, over
one, two, four and more levels. A trie of depth d so takes about log2(d) steps down and up, and a
popular opening is counted once per step instead of once per conversation.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.llm.skew import look_up
from farpoint.llm.text_arrays import text_udf
from farpoint.session import lineage_dir

ROOT = b""


@dataclass
class Trie:
    """``nodes``: name, first, depth, parent_first, n_members, n_children, n_leaves, saved_words.

    ``first`` is the smallest key of the sequences through a node, which with its depth identifies it.
    ``ends``: each sequence's key and the name of the node it ends at.
    """

    nodes: DataFrame
    ends: DataFrame


def _named(turns: Column) -> Column:
    """Names of all prefixes of a sequence, each from the one before, and the words of each turn."""

    @text_udf("names array<binary>, words array<bigint>")
    def build(column: pa.Array) -> pa.Array:
        names, words = [], []
        for turns in column.to_pylist():
            last, path = ROOT, []
            for turn in turns or ():
                role, text = ((turn[part] or "").encode() if turn else b"" for part in ("role", "text"))
                last = hashlib.blake2b(b"%b%d:%b%b" % (last, len(role), role, text), digest_size=16).digest()
                path.append(last)
            names.append(path)
            words.append([len(((turn or {}).get("text") or "").encode().split()) for turn in turns or ()])
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))], ["names", "words"]
        )

    return build(turns)


def _merged(parts: DataFrame) -> DataFrame:
    """One part for all that end at the same node of the same block."""
    same = [F.any_value(c).alias(c) for c in ("parent", "depth", "names", "words")]
    return parts.groupBy("last").agg(*same, F.min("first").alias("first"), F.sum("n").alias("n"))


def _halved(parts: DataFrame, half: int) -> DataFrame:
    """Cuts every part after ``half`` turns, and merges equal upper ends."""
    cut = F.least(F.size("names"), F.lit(half))
    upper = F.struct(
        F.element_at("names", cut).alias("last"), "parent", "depth", F.slice("names", 1, half).alias("names"), F.slice("words", 1, half).alias("words")
    )
    lower = F.struct(
        "last",
        F.get("names", F.lit(half - 1)).alias("parent"),
        (F.col("depth") + half).alias("depth"),
        F.slice("names", half + 1, half).alias("names"),
        F.slice("words", half + 1, half).alias("words"),
    )
    both = F.when(F.size("names") > half, F.array(upper, lower)).otherwise(F.array(upper))
    return _merged(parts.select(F.explode(both).alias("part"), "first", "n").select("part.*", "first", "n"))


def _grafted(totals: DataFrame, cuts: DataFrame, half: int) -> DataFrame:
    """Adds the totals of the trees below each cut to the cut and to all nodes above it in its block."""
    sums = ("n_leaves", "saved_words")
    tops = totals.filter((F.col("depth") - 1) % (2 * half) == half)
    below = tops.groupBy(F.col("parent").alias("last")).agg(*[F.sum(c).alias(c) for c in sums])
    added = cuts.join(below, "last").select(F.explode("names").alias("name"), *sums)
    added = added.groupBy("name").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    more = [(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]
    return totals.join(added, "name", "left").select(*[c for c in totals.columns if c not in sums], *more)


def build_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> Trie:
    """The trie of ``turns``, arrays of ``role, text``; each distinct beginning of them is a node.

    The textless root holds all conversations, also those whose turns are null or empty. Null roles,
    texts and turns count as empty. Repeated keys are conversations of their own; a node passed only by
    conversations without a key has a null ``first``. An empty table gives no nodes.
    """
    lineage_dir(conversations.sparkSession)
    named = conversations.select(F.col(key).alias("first"), _named(F.col(turns)).alias("path")).select("first", "path.*")
    last = F.when(F.size("names") > 0, F.element_at("names", -1)).otherwise(F.lit(ROOT))
    named = named.withColumn("last", last).checkpoint()
    parts = named.select("last", F.lit(ROOT).alias("parent"), F.lit(0).alias("depth"), "names", "words", "first", F.lit(1).cast("bigint").alias("n"))
    parts = _merged(parts).checkpoint()
    everything = parts.agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.max(F.size("names")).alias("length")).first()
    parts, half, cuts = parts.filter(F.size("names") > 0), 1, {}
    while 2 * half < (everything.length or 0):
        half *= 2
    while half and (everything.length or 0) > 1:
        parts = _halved(parts, half).checkpoint()
        cuts[half] = parts.filter((F.size("names") == half) & (F.col("depth") % (2 * half) == 0)).select("last", "names")
        half //= 2

    nodes = parts.select(F.col("last").alias("name"), "parent", (F.col("depth") + 1).alias("depth"), "first", F.col("n").alias("n_members"), F.get("words", F.lit(0)).alias("words"))
    root = conversations.sparkSession.range(0 if everything.n is None else 1).select(
        F.lit(ROOT).alias("name"),
        F.lit(None).cast("binary").alias("parent"),
        F.lit(0).alias("depth"),
        F.lit(everything.first).cast(conversations.schema[key].dataType).alias("first"),
        F.lit(everything.n or 0).cast("bigint").alias("n_members"),
        F.lit(0).cast("bigint").alias("words"),
    )
    nodes = nodes.unionByName(root)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "name", "left").fillna({"n_children": 0})
    known = nodes.filter("n_children > 0").select(F.col("name").alias("parent"), F.col("first").alias("parent_first"), "n_children")
    nodes = look_up(nodes.checkpoint(), known, "parent", "n_children", F.col("name"))
    totals = nodes.select("*", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), ((F.col("n_members") - 1) * F.col("words")).alias("saved_words")).checkpoint()
    for half in sorted(cuts):
        totals = _grafted(totals, cuts[half], half).checkpoint()
    whole = totals.filter("depth = 1").agg(F.sum("n_leaves"), F.sum("saved_words")).first()
    of_root = [F.when(F.col("depth") == 0, F.lit(total)).otherwise(F.col(c)).alias(c) for total, c in zip((whole[0] or 1, whole[1] or 0), ("n_leaves", "saved_words"))]
    columns = ("name", "first", "depth", "parent_first", "n_members", "n_children")
    return Trie(totals.select(*columns, *of_root), named.select(F.col("first").alias(key), F.col("last").alias("name")))
