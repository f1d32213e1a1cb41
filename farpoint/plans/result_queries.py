"""Jobs over the result folders of earlier runs: reading them back and summarizing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.values import zero_signless
from farpoint.operators.lines import KMEANS_METHODS, parse_result_text
from farpoint.operators.models import settle
from farpoint.plans import detect
from farpoint.sources import tables

RESULT_KEY = ["run_id", "part_file", "line_no"]
PARSED_COLUMNS = [
    "job_id",
    "run_id",
    "set_id",
    "method",
    "units",
    "part_file",
    "line_no",
    "x",
    "y",
    "cluster_id",
    "is_outlier",
]


def _checked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct result lines, each with its typed fields or the first rule it breaks."""
    lines = tables.result_lines(spark, tables_dir).dropDuplicates(RESULT_KEY)
    return parse_result_text(lines, "line", "method")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checked_lines(spark, tables_dir).filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def parse_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed result lines in their 4-field or 3-field layout."""
    return _parsed(spark, tables_dir)


def rejected_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result lines the reader drops, with the first rule each breaks."""
    checked = _checked_lines(spark, tables_dir)
    return checked.filter(F.col("reason").isNotNull()).select(*RESULT_KEY, "line", "reason")


def result_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result folder: lines read, kept and dropped, outliers and inliers kept."""
    checked = _checked_lines(spark, tables_dir)
    ok = F.col("reason").isNull()
    per_run = checked.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("set_id").alias("set_id"),
        F.min("method").alias("method"),
        F.min("units").alias("units"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(ok).alias("n_kept"),
        F.count_if(ok & F.col("is_outlier")).alias("n_outliers"),
        F.count_if(ok & ~F.col("is_outlier")).alias("n_inliers"),
    )
    return per_run.select(
        "run_id",
        "job_id",
        "set_id",
        "method",
        "units",
        "n_lines",
        "n_kept",
        (F.col("n_lines") - F.col("n_kept")).alias("n_rejected"),
        "n_outliers",
        "n_inliers",
    )


def result_cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per k-means result folder and cluster: points, outliers and bounding box."""
    parsed = _parsed(spark, tables_dir).filter(F.col("method").isin(*KMEANS_METHODS))
    return parsed.groupBy("run_id", "cluster_id").agg(
        F.min("units").alias("units"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_outlier").alias("n_outliers"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def compare_result_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detection job and method: points and outliers written in original units."""
    parsed = _parsed(spark, tables_dir).filter(F.col("units") == F.lit("original"))
    return parsed.groupBy("job_id", "method").agg(
        F.min("set_id").alias("set_id"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_outlier").alias("n_outliers"),
    )


def join_result_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detection job and position: the verdicts of all three methods side by side.

    Written results carry no point key, so rows belong together when their coordinates are equal. A
    position is an outlier of a method when any of its rows there is, and the verdict is null where the
    method's folder has none, as after a damaged line. ``n_points`` is the most rows that one folder has
    there. Rows are counted per folder first, so a position that fills a job moves as a few rows.
    """
    place = ["job_id", "set_id", "x", "y"]
    written = _parsed(spark, tables_dir).filter("units = 'original'")
    written = written.withColumns({"x": zero_signless("x"), "y": zero_signless("y")})
    folders = written.groupBy(*place, "run_id", "method").agg(F.count(F.lit(1)).alias("n"), F.max("is_outlier").alias("hit"))
    verdicts = [
        F.max(F.when(F.col("method") == method, F.col("hit"))).alias(name)
        for method, name in ((KMEANS_METHODS[0], "euclidean_outlier"), (KMEANS_METHODS[1], "mahalanobis_outlier"), ("radius", "radius_outlier"))
    ]
    return folders.groupBy(*place).agg(*verdicts, F.max("n").alias("n_points"))


def result_threshold_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scaled Euclidean folder and cluster: centre and the interval holding its threshold."""
    parsed = _parsed(spark, tables_dir).filter(
        (F.col("method") == F.lit("kmeans_euclidean")) & (F.col("units") == F.lit("scaled"))
    )
    keys = ["run_id", "cluster_id"]
    centres = settle(
        parsed.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_points"),
            F.avg("x").alias("center_x"),
            F.avg("y").alias("center_y"),
        )
    )
    joined = parsed.join(centres.joinable(), on=keys)
    dx = F.col("x") - F.col("center_x")
    dy = F.col("y") - F.col("center_y")
    dist = F.sqrt(dx * dx + dy * dy)
    return joined.groupBy(*keys).agg(
        F.first("n_points").alias("n_points"),
        F.first("center_x").alias("center_x"),
        F.first("center_y").alias("center_y"),
        F.max(F.when(~F.col("is_outlier"), dist)).alias("max_inlier_distance"),
        F.min(F.when(F.col("is_outlier"), dist)).alias("min_outlier_distance"),
    )


def rerun_result_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per result folder in original units: outliers as written, and as its detector finds them now.

    Each folder's points take the place of a set and their order of writing that of a point id. The
    counts show what a rebuilt job would change before it replaces the old one.
    """
    written = _parsed(spark, tables_dir).filter("units = 'original'")
    rows = written.select("run_id", F.struct("part_file", "line_no").alias("place"), "x", "y", "job_id", "set_id", "method", F.col("is_outlier").alias("before"))
    prepared = detect.prepare(rows, "run_id", "place")
    clustered, by_radius = (
        detect.Prepared(prepared.points.filter(of_method), prepared.model, "run_id", "place")
        for of_method in (F.col("method").isin(*KMEANS_METHODS), ~F.col("method").isin(*KMEANS_METHODS))
    )
    both = detect.both_flags(detect.cluster(clustered))
    now = F.when(F.col("method") == KMEANS_METHODS[0], F.col("is_outlier")).otherwise(F.col("m_outlier"))
    keep = ["run_id", "job_id", "set_id", "method", "before"]
    flags = both.select(*keep, now.alias("now")).unionByName(detect.radius_flags(by_radius).select(*keep, F.col("is_outlier").alias("now")))
    return flags.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("set_id").alias("set_id"),
        F.min("method").alias("method"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("before").alias("n_outliers_before"),
        F.count_if("now").alias("n_outliers_now"),
        F.count_if(F.col("before") != F.col("now")).alias("n_changed"),
    )


def radius_flags_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized results of earlier runs with a radius verdict, in the units they were written in."""
    rows = _parsed(spark, tables_dir).filter("units = 'scaled'").select(*RESULT_KEY, "x", "y", "cluster_id", F.col("is_outlier").alias("written"))
    flagged = detect.detect_radius(rows, detect.RADIUS, detect.MIN_NEIGHBORS, group="run_id", key="line_no", scale=False)
    return flagged.select(*RESULT_KEY, "x", "y", "cluster_id", F.col("written").alias("is_outlier"), F.col("is_outlier").alias("radius_outlier"))
