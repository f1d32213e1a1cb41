"""Connected components of a graph given as links, by alternating stars.

Each round replaces links by links to smaller nodes: first every node passes its larger
neighbours to the smallest node it knows, then its smaller ones. The links of a component shrink
to a star around its smallest node in a logarithmic number of rounds. Only minima and joins are
used, so no component, however large, meets in one task, and the joins are by shuffle, so none has to
fit into the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import lineage_dir


def _stars(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links the larger (or the smaller) neighbours of each node to the smallest node around it."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = both.filter("b > a") if larger else both
    out = moved.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    Links are undirected; nulls, repeated links and links of a node to itself are ignored, so a
    node without any other link has no row.
    """
    lineage_dir(links.sparkSession)
    a, b = F.col(a), F.col(b)
    stars = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull())
    stars, before = stars.filter("a > b").distinct().checkpoint(), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        stars = _stars(_stars(stars, larger=True), larger=False).checkpoint()
