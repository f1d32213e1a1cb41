"""Bounded training samples, taken by a hash of the key so that every run picks the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _up_to(size: int, rows: int) -> int:
    """The hash below which ``size`` of ``rows`` rows lie, among all 64-bit numbers."""
    return (1 << 64) * min(size, rows) // max(1, rows) - (1 << 63)


def bounded_sample(rows: DataFrame, key: str, size: int, group: str | None = None) -> DataFrame:
    """About ``size`` rows (of each ``group``), or all rows where there are no more.

    The share to take follows from one count; rows with a null key are never picked. The number of
    groups must be small (a few thousand), as their shares become one expression.
    """
    rows = rows.filter(F.col(key).isNotNull())
    place = F.xxhash64(F.col(key), F.lit("training sample")).cast("decimal(20,0)")
    if group is None:
        return rows.filter(place < F.lit(str(_up_to(size, rows.count()))).cast("decimal(20,0)"))
    shares = {r[0]: str(_up_to(size, r[1])) for r in rows.filter(F.col(group).isNotNull()).groupBy(group).count().collect()}
    if not shares:
        return rows.limit(0)
    limits = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    return rows.filter(place < limits[F.col(group)].cast("decimal(20,0)"))
