"""Joins in which one key may hold a third of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, uses: str, spread: Column) -> DataFrame:
    """``rows`` with the other columns of ``table``, which has one row per ``key``; nulls where it has none.

    ``uses`` is the number of rows that hold a key. Keys of more than a thousandth of all rows, of which
    there are fewer than a thousand, are broadcast. Rows that find theirs there, and those with a null
    key, are spread by ``spread`` instead of meeting in one task.
    """
    values = [c for c in table.columns if c not in (key, uses)]
    total = table.agg(F.sum(uses)).first()[0] or 0
    found = F.struct(*values)
    hot = table.filter(F.col(uses) * HOT_KEYS > total).select(key, found.alias("_hot"))
    # Always 0, but no constant: Spark would take a constant out of the join key, and all spread rows would meet again.
    cold = table.select(key, (F.col(uses).cast("bigint") % 1).alias("_place"), found.alias("_cold"))
    alone = F.col("_hot").isNotNull() | F.col(key).isNull()
    rows = rows.join(F.broadcast(hot), key, "left").withColumn("_place", F.when(alone, F.xxhash64(spread).bitwiseOR(F.lit(1))).otherwise(F.lit(0)))
    rows = rows.join(cold, [key, "_place"], "left").withColumn("_found", F.coalesce("_hot", "_cold"))
    return rows.select("*", *[F.col("_found")[v].alias(v) for v in values]).drop("_hot", "_cold", "_found", "_place")
