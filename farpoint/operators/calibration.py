"""The radius that makes the radius detector as strict as asked, exactly and per group.

A radius flags the points whose n-th nearest neighbour lies beyond it, so the least radius that flags
at most m points is the (m + 1)-th largest of these distances. Two steps find it without measuring
them all:

1. Cells whose sides are powers of two bracket it. A point with n or fewer points (itself included) in the
   3x3 cells around it has its n-th neighbour beyond one side; any other has it within the diagonal of two
   cells. Only cell totals are exchanged, a few sides at a time.
2. Points that certainly have n neighbours below the bracket drop out. For the others the distance is
   measured, and the one of the wanted rank is looked up through a histogram, so that no task sorts a
   whole group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farpoint.operators.models import Settled, join_model, settle
from farpoint.operators.neighbors import cell, collapse, neighbor_pairs, unsettled

# Exponents of the smallest and largest cell side, in standardized units. Below the smallest, distinct
# standardized coordinates don't occur; the largest covers every set, as no point lies more than the
# square root of their number away from the mean.
FINEST, COARSEST = -104, 24
PROBES = 5
# Tried first, since most radii lie among them.
USUAL = (-12, -6, -4, -2, 0)
BINS_PER_UNIT = 1024
# A distance within the bracket is below this many of its lower ends: twice the diagonal of two cells.
REACH = 6.0


def _side(exponent: str):
    return F.pow(F.lit(2.0), F.col(exponent))


def _block_totals(coords: DataFrame, keys: list[str], side) -> DataFrame:
    """Per cell of the given side: its ``own`` points (null if none) and those ``near``, in the 3x3 cells around."""
    cells = coords.groupBy(*keys, cell("sx", side).alias("gx"), cell("sy", side).alias("gy")).agg(F.sum("w").alias("w"))
    around = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    own = F.when((F.col("o.dx") == 0) & (F.col("o.dy") == 0), F.col("w"))
    return (
        cells.withColumn("o", F.explode(around))
        .select(*keys, (F.col("gx") + F.col("o.dx")).alias("gx"), (F.col("gy") + F.col("o.dy")).alias("gy"), "w", own.alias("own"))
        .groupBy(*keys, "gx", "gy")
        .agg(F.sum("w").alias("near"), F.sum("own").alias("own"))
    )


def _sparse_weights(coords: DataFrame, keys: list[str], min_neighbors: int) -> DataFrame:
    """Per group and side: the points with ``min_neighbors`` or fewer points in the 3x3 cells around them."""
    sparse = F.when(F.col("near") <= min_neighbors, F.col("own"))
    return _block_totals(coords, keys, _side("e")).groupBy(*keys).agg(F.coalesce(F.sum(sparse), F.lit(0)).alias("n_sparse"))


def _brackets(coords: DataFrame, allowed: DataFrame, group: list[str], min_neighbors: int) -> Settled:
    """Per group: neighbouring exponents ``lo`` and ``hi`` between which few enough points become sparse."""
    found = settle(allowed.withColumns({"lo": F.lit(FINEST), "hi": F.lit(COARSEST)}))
    sides = F.array(*[F.lit(e) for e in USUAL])
    while True:
        probes = Settled(found.df.select(*group, F.explode(sides).alias("e")), found.small)
        counts = _sparse_weights(join_model(coords, probes, group), [*group, "e"], min_neighbors)
        many = F.col("n_sparse") > F.col("n_allowed")
        moved = join_model(counts, found, group).groupBy(*group).agg(
            F.max(F.when(many, F.col("e"))).alias("_lo"), F.min(F.when(~many, F.col("e"))).alias("_hi")
        )
        moved = found.df.join(moved, group, "left")
        found = settle(moved.select(*group, "n_allowed", F.coalesce("_lo", "lo").alias("lo"), F.coalesce("_hi", "hi").alias("hi")))
        width = found.df.agg(F.max(F.col("hi") - F.col("lo"))).first()[0]
        if width is None or width <= 1:
            return found
        step = F.ceil((F.col("hi") - F.col("lo")) / (PROBES + 1)).cast("int")
        sides = F.filter(F.transform(F.sequence(F.lit(1), F.lit(PROBES)), lambda i: F.col("lo") + i * step), lambda e: e < F.col("hi"))


def _neighbor_distances(coords: DataFrame, group: list[str], min_neighbors: int) -> DataFrame:
    """Coordinates whose n-th neighbour may lie one unit away or farther, with that distance.

    It is infinite where the cells searched hold too few points, and then it exceeds ``REACH``. Half of that is
    enough for coordinates with n neighbours in the cells of one unit around them.
    """
    blocks = _block_totals(coords, group, 1.0).filter("own is not null")
    placed = unsettled(coords, group, 1.0, min_neighbors).withColumns({"gx": cell("sx", 1.0), "gy": cell("sy", 1.0)})
    reach = F.when(F.col("near") > min_neighbors, REACH / 2).otherwise(REACH)
    open_ones = placed.join(blocks, [*group, "gx", "gy"]).select(*group, reach.alias("reach"), "sx", "sy")
    others = coords.withColumn("reach", F.explode(F.array(F.lit(REACH / 2), F.lit(REACH))))
    nearest = Window.partitionBy(*group, "sx", "sy").orderBy("d2", "qx", "qy")
    pairs = neighbor_pairs(open_ones, others, [*group, "reach"], F.col("reach"))
    closest = pairs.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= min_neighbors + 1)
    enough = F.sum("w").over(nearest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > min_neighbors
    distance = F.sqrt(F.min(F.when(F.col("enough"), F.col("d2"))))
    measured = closest.withColumn("enough", enough).groupBy(*group, "sx", "sy").agg(
        F.coalesce(distance, F.lit(float("inf"))).alias("distance"), F.max(F.when(F.col("d2") == 0, F.col("w"))).alias("w")
    )
    return measured.groupBy(*group, "distance").agg(F.sum("w").alias("w"))


def least_radii(points: DataFrame, allowed: DataFrame, group: list[str], min_neighbors: int) -> DataFrame:
    """Per group: the least ``radius`` at which at most ``n_allowed`` points have too few neighbours.

    ``points`` has the group and ``sx`` and ``sy``; ``allowed`` has the group and ``n_allowed``, and no group
    of ``min_neighbors`` or fewer points, where no radius helps. The radius is 0 where copies are enough.
    """
    coords = collapse(points, group).persist(StorageLevel.MEMORY_AND_DISK)
    found = _brackets(coords, allowed, group, min_neighbors)
    in_units = join_model(coords, found, group).select(*group, (F.col("sx") / _side("lo")).alias("sx"), (F.col("sy") / _side("lo")).alias("sy"), "w")
    bins = F.floor(F.least("distance", F.lit(REACH)) * BINS_PER_UNIT)
    distances = _neighbor_distances(in_units, group, min_neighbors).withColumn("bin", bins).persist(StorageLevel.MEMORY_AND_DISK)
    from_top = Window.partitionBy(*group).orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = distances.groupBy(*group, "bin").agg(F.sum("w").alias("n")).withColumn("upto", F.sum("n").over(from_top))
    wanted = join_model(totals, found, group).filter((F.col("upto") > F.col("n_allowed")) & (F.col("upto") - F.col("n") <= F.col("n_allowed")))
    wanted = settle(wanted.select(*group, "bin", (F.col("upto") - F.col("n")).alias("beyond"), "n_allowed"))
    downwards = Window.partitionBy(*group).orderBy(F.desc("distance")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_model(distances, wanted, [*group, "bin"]).withColumn("rank", F.col("beyond") + F.sum("w").over(downwards))
    units = ranked.filter(F.col("rank") > F.col("n_allowed")).groupBy(*group).agg(F.max("distance").alias("units"))
    radii = settle(found.df.join(units, group, "left").select(*group, F.coalesce(F.col("units") * _side("lo"), F.lit(0.0)).alias("radius")))
    if radii.small:
        distances.unpersist()
        coords.unpersist()
    return radii.df
