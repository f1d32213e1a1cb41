"""Operators on detection results: projections, splits, counts, per-cluster output, comparison.

A results frame has ``x``, ``y`` and ``is_outlier`` (and ``cluster_id`` for the k-means
detectors); the caller's other columns pass through where noted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble_features(points: DataFrame, cols: tuple[str, str] = ("x", "y"), out: str = "features") -> DataFrame:
    """Packs the coordinates into one array column, for tools that want a feature vector."""
    return points.withColumn(out, F.array(*[F.col(c).cast("double") for c in cols]))


def project_results(flagged: DataFrame, clustered: bool = True) -> DataFrame:
    """The result layout in original units: x, y, [cluster_id,] is_outlier (one row per point)."""
    cols = ["x", "y", "cluster_id", "is_outlier"] if clustered else ["x", "y", "is_outlier"]
    return flagged.select(*cols)


def project_scaled_results(flagged: DataFrame) -> DataFrame:
    """The same layout in standardized units: sx and sy become x and y."""
    return flagged.select(F.col("sx").alias("x"), F.col("sy").alias("y"), "cluster_id", "is_outlier")


def split_outliers(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(inliers, outliers) by the flag."""
    return results.filter(~F.col("is_outlier")), results.filter(F.col("is_outlier"))


def count_outliers(results: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Points and flagged points, overall or per ``by`` columns; counts are 64-bit."""
    aggs = [F.count(F.lit(1)).alias("n_points"), F.count_if("is_outlier").alias("n_outliers")]
    return results.groupBy(*by).agg(*aggs)


def outliers_per_cluster(results: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Flagged points per cluster (and ``by`` columns); clusters without any are omitted."""
    return results.filter(F.col("is_outlier")).groupBy(*by, "cluster_id").agg(F.count(F.lit(1)).alias("n_outliers"))


def partition_by_cluster(results: DataFrame, path: str, by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Writes the results as one Parquet folder per (``by``...,) cluster, each row once.

    The write is partitioned by the cluster columns, so a reader of one cluster's folder reads
    that cluster alone and no cluster is ever gathered into one task or onto the driver.
    """
    results.write.mode(mode).partitionBy(*by, "cluster_id").parquet(path)


def compare_methods(results: Mapping[str, DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """Puts several detectors' results side by side: (method, [by...,] n_points, n_outliers)."""
    frames = [
        r.select(*by, "is_outlier").withColumn("method", F.lit(name)) for name, r in results.items()
    ]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("method", *by).agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if("is_outlier").alias("n_outliers")
    )
