"""Jobs that act on outliers: publishing the points without them, matching detectors, joining incidents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.values import utc_hour_start
from farpoint.operators.calibration import least_radii
from farpoint.operators.models import join_model, settle
from farpoint.plans import detect, sinks
from farpoint.plans.point_queries import GROUP, KEY, latest_points, source_name
from farpoint.session import scratch_path
from farpoint.sources import tables

CLEAN_COLUMNS = [GROUP, KEY, "x", "y", "observed_at"]


def judge_points(current: DataFrame, registry: DataFrame) -> tuple[DataFrame, detect.Prepared]:
    """Every current point, unchanged, with the ``reason`` to hold it back; null for clean ones.

    The first that applies counts: the registry lacks its set, a coordinate is unusable, or the Euclidean
    detector, fitted on all points, flags it. Also returns the cached points behind the verdicts. The
    points are read twice, so ``current`` should be a stored table.
    """
    given = F.struct("x", "y").alias("given")
    prepared = detect.prepare(current.select(GROUP, KEY, "x", "y", "observed_at", given), GROUP, KEY)
    flagged = detect.euclidean_flags(detect.cluster(prepared))
    fault = F.when(F.col("was_imputed"), "incomplete").when(F.col("is_outlier"), "outlier")
    judged = flagged.select(GROUP, KEY, "given.x", "given.y", "observed_at", fault.alias("fault"))
    without_model = join_model(current, prepared.model.model, GROUP, "left_anti").select(*CLEAN_COLUMNS, F.lit("incomplete").alias("fault"))
    known = settle(registry.select(GROUP).distinct().withColumn("known", F.lit(True)))
    reason = F.when(F.col("known").isNull(), "unknown_set").otherwise(F.col("fault"))
    return join_model(judged.unionByName(without_model), known, GROUP, "left").select(*CLEAN_COLUMNS, reason.alias("reason")), prepared


def publish_clean_points(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes points fit for analysis to ``clean`` and the others, with the reason, to ``held_back``."""
    out = output_dir or scratch_path(spark, "clean-points")
    latest = latest_points(spark, tables_dir).select(*CLEAN_COLUMNS)
    current = sinks.store(spark, latest, scratch_path(spark, "current-points"))
    judged, prepared = judge_points(current, tables.point_sets(spark, tables_dir))
    sinks.store(spark, judged.filter("reason is not null"), os.path.join(out, "held_back"))
    clean = sinks.store(spark, judged.filter("reason is null").drop("reason"), os.path.join(out, "clean"))
    prepared.release()
    return clean


def calibrate_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: the least radius that flags no more points than the Euclidean detector does.

    It is null for sets so small that every radius flags all their points.
    """
    prepared = detect.prepare(latest_points(spark, tables_dir).select(GROUP, KEY, "x", "y"), GROUP, KEY)
    flagged = detect.euclidean_flags(detect.cluster(prepared))
    counts = settle(flagged.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_points"), F.count_if("is_outlier").alias("n_outliers")))
    allowed = counts.df.filter(F.col("n_points") > detect.MIN_NEIGHBORS).select(GROUP, F.col("n_outliers").alias("n_allowed"))
    radii = least_radii(prepared.points, allowed, [GROUP], detect.MIN_NEIGHBORS)
    if counts.small:
        prepared.release()
    return counts.df.join(radii, GROUP, "left").select(GROUP, "n_points", "n_outliers", "radius")


def join_runs(flagged: DataFrame, channel: list[str]) -> DataFrame:
    """Outliers of a channel that follow each other without a normal point between them, one row per run.

    ``flagged`` has the channel's columns, ``point_id``, ``observed_at`` (never null), ``distance``,
    ``threshold`` and ``is_outlier``. All outliers of a run have equally many normal points before them.
    These are counted within each hour and added up over the hours, so that the points of a busy channel
    are sorted by many tasks.
    """
    hourly = flagged.withColumn("hour", utc_hour_start("observed_at"))
    normal = F.when(F.col("is_outlier"), 0).otherwise(1)
    before = Window.partitionBy(*channel).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hourly.groupBy(*channel, "hour").agg(F.sum(normal).alias("n"), F.count_if("is_outlier").alias("hits"))
    hours = hours.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0))).filter("hits > 0")
    in_order = Window.partitionBy(*channel, "hour").orderBy("observed_at", KEY)
    outliers = hourly.withColumn("normals", F.sum(normal).over(in_order)).filter("is_outlier")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"h.{c}")) for c in [*channel, "hour"]]
    placed = outliers.alias("o").join(hours.select(*channel, "hour", "earlier").alias("h"), same)
    placed = placed.select("o.*", (F.col("normals") + F.col("earlier")).alias("run"))
    first = F.min(F.struct("observed_at", KEY))
    return placed.groupBy(*channel, "run").agg(
        first[KEY].alias("first_point_id"),
        first["observed_at"].alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count(F.lit(1)).alias("n_outliers"),
        F.max(F.col("distance") / F.col("threshold")).alias("peak_factor"),
    ).drop("run")


def outlier_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and sending channel: Euclidean outliers in a row, as one incident each.

    Points are in order of measurement; those without a time are left out. Points without a channel form one.
    """
    latest = latest_points(spark, tables_dir).select(GROUP, KEY, "x", "y", "observed_at", source_name().alias("source"))
    flagged = detect.euclidean_flags(detect.cluster(detect.prepare(latest, GROUP, KEY)))
    return join_runs(flagged.filter("observed_at is not null"), [GROUP, "source"])
