"""Jobs that watch the point log itself: delivery quality, hourly loads, orphans and upserts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farpoint.functions.values import MICROS_PER_HOUR, nonfinite, usable, zero_signless
from farpoint.operators import keyed
from farpoint.operators import points as pts
from farpoint.operators.models import settle
from farpoint.plans.sinks import store
from farpoint.session import scratch_path
from farpoint.sources import tables

def is_late_at(received, observed):
    """Arrived more than one hour after measurement; a null measurement time is not late."""
    gap = F.unix_micros(received) - F.unix_micros(observed)
    return F.coalesce(gap > F.lit(MICROS_PER_HOUR), F.lit(False))


def is_late(received: str = "received_at", observed: str = "observed_at"):
    return is_late_at(F.col(received), F.col(observed))


def point_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: copies, re-deliveries, corrections, missing values, late rows, registry match.

    The log is hash-partitioned by point_id once. Every later step groups by keys that include
    point_id (distinct rows, distinct values, each point's latest version as the maximum of its
    version key), so none of them shuffles the log again; only the small per-set results move.
    """
    raw = tables.raw_points(spark, tables_dir).repartition("point_id")
    cols = list(tables.RAW_POINT_COLUMNS)
    version = F.struct(*[F.col(c) for c in pts.VERSION_ORDER])
    rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    values = rows.groupBy("point_id", "set_id", zero_signless("x").alias("nx"), zero_signless("y").alias("ny")).agg(
        F.sum("_c").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.max(version).alias("_v")
    )
    per_point_set = values.groupBy("point_id", "set_id").agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_distinct").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_values"),
        F.max("_v").alias("_v"),
    )
    # One row per point: its per-set counts (a point's rows name one set, rarely a few) and its
    # latest version; exploding both into per-set contributions avoids forking the plan, which
    # would read and shuffle the log a second time.
    per_point = per_point_set.groupBy("point_id").agg(
        F.collect_list(F.struct("set_id", "n_rows", "n_distinct", "n_values")).alias("_sets"),
        F.max("_v").alias("v"),
    )
    v = F.col("v")
    missing = ~(usable(v["x"]) & usable(v["y"]))
    nonfin = nonfinite(v["x"]) | nonfinite(v["y"])
    late = is_late_at(v["received_at"], v["observed_at"])
    zero_l = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    from_sets = F.transform(
        "_sets",
        lambda e: F.struct(
            e["set_id"].alias("set_id"),
            e["n_rows"].alias("n_rows"),
            one.alias("n_points"),
            (e["n_rows"] - e["n_distinct"]).alias("n_copies"),
            F.when(e["n_distinct"] >= 2, one).otherwise(zero_l).alias("n_redelivered"),
            F.when(e["n_values"] >= 2, one).otherwise(zero_l).alias("n_corrected"),
            zero_l.alias("n_missing"),
            zero_l.alias("n_nonfinite"),
            zero_l.alias("n_late"),
            F.lit(False).alias("_current"),
        ),
    )
    from_latest = F.struct(
        v["set_id"].alias("set_id"),
        zero_l.alias("n_rows"),
        zero_l.alias("n_points"),
        zero_l.alias("n_copies"),
        zero_l.alias("n_redelivered"),
        zero_l.alias("n_corrected"),
        F.when(missing, one).otherwise(zero_l).alias("n_missing"),
        F.when(nonfin, one).otherwise(zero_l).alias("n_nonfinite"),
        F.when(late, one).otherwise(zero_l).alias("n_late"),
        F.lit(True).alias("_current"),
    )
    parts = per_point.select(F.explode(F.concat(from_sets, F.array(from_latest))).alias("p")).select("p.*")
    sums = ["n_rows", "n_points", "n_copies", "n_redelivered", "n_corrected", "n_missing", "n_nonfinite", "n_late"]
    per_set = parts.groupBy("set_id").agg(
        *[F.sum(c).alias(c) for c in sums], F.max(F.col("_current") == F.lit(False)).alias("_in_log")
    ).filter(F.col("_in_log"))
    registry = settle(tables.point_sets(spark, tables_dir).select("set_id", F.lit(True).alias("_known")))
    zero = F.lit(0).cast("long")
    return (
        per_set.join(registry.joinable(), on="set_id", how="left")
        .select(
            "set_id",
            "n_rows",
            "n_points",
            "n_copies",
            "n_redelivered",
            "n_corrected",
            F.coalesce("n_missing", zero).alias("n_missing"),
            F.coalesce("n_nonfinite", zero).alias("n_nonfinite"),
            F.coalesce("n_late", zero).alias("n_late"),
            F.coalesce("_known", F.lit(False)).alias("known_set"),
        )
    )


def batch_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly load: rows, distinct points, points first seen, late rows, arrival span.

    The log is shuffled once, by point_id. There each row is compared with the one before it, in order of
    load, so that a task sorts its rows and holds no table of points. Only sums, combined map-side, move by load.
    """
    raw = tables.raw_points(spark, tables_dir).select("batch_id", "point_id", "observed_at", "received_at")
    before = F.lag(F.struct("batch_id")).over(Window.partitionBy("point_id").orderBy("batch_id"))
    last = F.col("_before.batch_id")
    return raw.withColumn("_before", before).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_before").isNull() | ~last.eqNullSafe(F.col("batch_id"))).alias("n_points"),
        F.count_if(F.col("batch_id").isNotNull() & last.isNull()).alias("n_new_points"),
        F.count_if(is_late()).alias("n_late_rows"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def orphan_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Current points whose set is missing from the registry, written to a quarantine table."""
    cur = pts.current_points(tables.raw_points(spark, tables_dir))
    registry = settle(tables.point_sets(spark, tables_dir).select("set_id"))
    orphans = cur.join(registry.joinable(), on="set_id", how="left_anti").select(
        "point_id", "set_id", "x", "y", "observed_at", "received_at"
    )
    out = output_dir or scratch_path(spark, "orphan-points")
    path = os.path.join(out, "quarantine")
    orphans.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def point_history(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of each point with the period in which it was current, written as a table.

    ``points.versions_at`` restores from it the points that any past run saw.
    """
    out = output_dir or scratch_path(spark, "point-history")
    return store(spark, pts.versions(tables.raw_points(spark, tables_dir)), os.path.join(out, "history"))


# --- keyed upsert of hourly loads -------------------------------------------------------------


def _merged_schema(batches: DataFrame) -> StructType:
    return batches.select(*pts.CURRENT_COLUMNS, "batch_id").schema


def merge_batches(spark: SparkSession, batches: DataFrame, table_dir: str) -> None:
    """Upserts any number of hourly loads, in batch_id order, into the table under ``table_dir``.

    Each row that improves on its point's state at that time is added with its batch_id, so the
    table after every single batch stays readable. Applying a batch again adds nothing, and the
    order in which batches are applied does not change the final state. The highest batch_id is
    noted in ``applied_batches``.
    """
    path = os.path.join(table_dir, "points")
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    stored = keyed.loads(spark, path, _merged_schema(batches))
    newest = stored.agg(F.max("load")).first()[0]
    keyed.add_load(keyed.improvements(batches, stored), path, 0 if newest is None else newest + 1)
    spark.createDataFrame([(int(last),)], "last_batch_id long").write.mode("append").parquet(
        os.path.join(table_dir, "applied_batches")
    )


def points_after(spark: SparkSession, table_dir: str, schema: StructType, batch_id: int | None = None) -> DataFrame:
    """The merged table as it was after a batch of those applied in order, by default the last."""
    stored = keyed.loads(spark, os.path.join(table_dir, "points"), schema)
    if batch_id is not None:
        stored = stored.filter(F.col("batch_id") <= batch_id)
    return keyed.latest_versions(stored).select(*pts.CURRENT_COLUMNS)


def merge_point_batches(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Applies every hourly load of the point log to a keyed table and returns the final table."""
    out = output_dir or scratch_path(spark, "merged-points")
    raw = tables.raw_points(spark, tables_dir)
    merge_batches(spark, raw, out)
    return points_after(spark, out, _merged_schema(raw))
