"""Mixing documents to target weights over a tree of groups.

The tree's levels are columns, such as domain, language and source. A token budget is passed down
the tree in proportion to weights. A group that cannot use its share, because it has too few tokens
even when repeated, leaves the rest to its siblings, and only what a whole branch cannot use goes to
the branches beside it. Each leaf then takes whole passes over its documents and, of one more pass
in seeded random order, the longest prefix that fits.

Everything is built from grouped sums. The prefix of a leaf is found by summing tokens over 4096
ranges of the random order first, so that only the one range in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.models import Settled, join_model, settle
from farpoint.session import lineage_dir

RANGE_BITS = 12


def estimated_tokens(text: Column) -> Column:
    """One token for every four UTF-8 bytes, rounded up; 0 for a null or empty text."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("bigint")


def _names(levels: Mapping[str, Column]) -> list[Column]:
    return [F.coalesce(c.cast("string"), F.lit("")).alias(f"_level_{name}") for name, c in levels.items()]


def share_out(groups: DataFrame, within: Sequence[str], capacity: str = "capacity", weight: str = "weight", budget: str = "budget") -> DataFrame:
    """Replaces each group's ``budget`` (that of its parent) by its own share.

    Shares follow the weights, but none exceeds its capacity; what a group cannot take is shared
    among the others of the same ``within`` columns in the same way. Groups without a positive
    weight and capacity are left out.
    """
    groups = groups.filter((F.col(weight) > 0) & (F.col(capacity) > 0)).withColumn("_ratio", F.col(capacity) / F.col(weight))
    family = Window.partitionBy(*within)
    ranked = family.orderBy("_ratio", *[c for c in groups.columns if c.startswith("_level_")])
    taken = F.sum(capacity).over(ranked.rowsBetween(Window.unboundedPreceding, 0))
    others = F.coalesce(F.sum(weight).over(ranked.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0))
    groups = groups.withColumn("_full", taken + F.col("_ratio") * others <= F.col(budget))
    spent = F.sum(F.when(F.col("_full"), F.col(capacity)).otherwise(0)).over(family)
    open_weight = F.sum(F.when(~F.col("_full"), F.col(weight))).over(family)
    part = F.least(F.col(capacity), (F.col(budget) - spent) * F.col(weight) / open_weight)
    own = F.when(F.col("_full"), F.col(capacity)).otherwise(part)
    return groups.withColumn(budget, own.cast("double")).drop("_ratio", "_full")


@dataclass(frozen=True)
class Mixture:
    """What each leaf contributes: whole passes, and the end of its prefix in one more."""

    leaves: Settled
    levels: Mapping[str, Column]
    key: str
    seed: int

    def select(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` in the mixture, once for every pass that includes them.

        ``epoch`` counts a row's passes from 0 (a column of that name is replaced). Rows that are
        repeated in ``docs`` are in or out together.
        """
        placed = join_model(_placed(docs.drop("epoch"), self.levels), self.leaves, list(map("_level_{}".format, self.levels)))
        times = F.col("_passes") + (_order(self.key, self.seed, F.col("_passes")) <= F.col("_end")).cast("int")
        taken = placed.withColumn("_times", times).filter("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        return taken.select(*[c for c in docs.columns if c != "epoch"], "epoch")


def _placed(docs: DataFrame, levels: Mapping[str, Column]) -> DataFrame:
    return docs.select("*", *_names(levels))


def _order(key: str, seed: int, epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed), epoch.cast("int")), 1)


def plan_mixture(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    share: float,
    max_epochs: int = 1,
    tokens: Column | None = None,
    key: str = "doc_id",
    seed: int = 0,
) -> Mixture:
    """Plans a mixture of ``share`` times the tokens of ``docs``.

    ``levels`` maps level names to columns, from the root down. ``weights`` gives the weight of a
    node by its path, such as ``"web/en"``, relative to its siblings; others weigh 1. A null level
    is the group with an empty name. ``tokens`` defaults to an estimate from ``text``. No document
    is taken more than ``max_epochs`` times, so the mixture is smaller where tokens run out. Leaves
    without tokens are left out, and an empty table gives an empty mixture.
    """
    lineage_dir(docs.sparkSession)
    tokens = estimated_tokens(F.col("text")) if tokens is None else tokens
    paths = [f"_level_{name}" for name in levels]
    rows = docs.select(F.col(key), tokens.alias("_tokens"), *_names(levels)).checkpoint()
    leaves = settle(rows.groupBy(*paths).agg(F.sum("_tokens").alias("_size"))).df
    weight_of = F.create_map(*[F.lit(x) for path, w in ({"": 1.0} | dict(weights)).items() for x in (path, float(w))])
    total = leaves.agg(F.sum("_size")).first()[0] or 0
    above = leaves.withColumn("budget", F.lit(float(share * total)))
    for depth in range(1, len(paths) + 1):
        groups = above.groupBy(*paths[:depth]).agg((F.sum("_size") * max_epochs).alias("capacity"), F.first("budget").alias("budget"))
        groups = groups.withColumn("weight", F.coalesce(weight_of[F.concat_ws("/", *paths[:depth])], F.lit(1.0)))
        shared = settle(share_out(groups, paths[: depth - 1] or [F.lit(0)])).df.select(*paths[:depth], "budget")
        above = above.drop("budget").join(shared, paths[:depth])
    passes = F.floor(F.col("budget") / F.col("_size")).cast("int")
    above = settle(above.select(*paths, passes.alias("_passes"), (F.col("budget") - passes * F.col("_size")).alias("_rest")))
    ordered = join_model(rows, above, paths).withColumn("_order", _order(key, seed, F.col("_passes")))
    ordered = ordered.withColumn("_range", F.shiftright("_order", 63 - RANGE_BITS))
    ranges = ordered.groupBy(*paths, "_range").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    so_far = F.sum("_sum").over(Window.partitionBy(*paths).orderBy("_range"))
    last = ranges.withColumn("_before", so_far - F.col("_sum")).filter((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_sum") > F.col("_rest")))
    last = settle(last.select(*paths, "_range", "_before"))
    inside = join_model(ordered, last, [*paths, "_range"])
    running = F.sum("_tokens").over(Window.partitionBy(*paths).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0))
    inside = inside.withColumn("_fits", F.col("_before") + running <= F.col("_rest"))
    start = F.call_function("shiftleft", F.first("_range"), F.lit(63 - RANGE_BITS)) - 1
    end = F.coalesce(F.max(F.when(F.col("_fits"), F.col("_order"))), start)
    # Whole passes alone leave no room for another one, not even for empty texts.
    ends = inside.groupBy(*paths).agg(F.when(F.first("_rest") > 0, end).otherwise(-1).alias("_end"))
    return Mixture(settle(above.df.join(ends, paths).select(*paths, "_passes", "_end")), dict(levels), key, seed)
