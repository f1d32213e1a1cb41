"""Small per-group model tables: settle them once, then join them back to the points.

A model table has one or a few rows per group (set or file). Its size is checked, never assumed:
up to ``max_rows`` rows it is brought to the driver through a bounded ``limit`` and rebuilt as a
local relation, which Spark broadcasts. Beyond that it is checkpointed to the shared lineage
folder and joined by shuffle, where adaptive execution can still split a hot group.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.session import lineage_dir

# Largest model table broadcast to every task; 200k rows of a few doubles stay far below
# Spark's broadcast limits and take well under a second to ship.
MAX_BROADCAST_ROWS = 200_000


class Settled:
    """A model table whose size is known, with the join strategy that size allows."""

    def __init__(self, df: DataFrame, small: bool):
        self.df = df
        self.small = small

    def joinable(self) -> DataFrame:
        return F.broadcast(self.df) if self.small else self.df


def settle(df: DataFrame, max_rows: int | None = None, costly: bool = False) -> Settled:
    """Compute a model table once and cut its lineage, checking its size on the way.

    A table found to be large is computed again to be checkpointed, unless it is ``costly``: then its rows are
    cached in between.
    """
    if costly:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        settled = settle(cached, max_rows)
        cached.unpersist()
        return settled
    spark = df.sparkSession
    max_rows = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows:
        return Settled(spark.createDataFrame(head, schema=df.schema), True)
    lineage_dir(spark)
    return Settled(df.checkpoint(eager=True), False)


def local_table(spark, table, schema) -> DataFrame:
    """A DataFrame over a small Arrow table built on the driver."""
    return spark.createDataFrame(table, schema=schema)


def join_model(points: DataFrame, model: Settled, on: list[str] | str, how: str = "inner") -> DataFrame:
    return points.join(model.joinable(), on=on, how=how)
