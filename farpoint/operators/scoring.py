"""Distances to a cluster centre, per-cluster statistics and the outlier threshold rule.

A point is an outlier when its distance exceeds its cluster's mean distance plus ``n_sigma``
population standard deviations, computed over every point of the cluster (outliers and imputed
points included). Statistics are one grouped aggregation with map-side partial results; they
come back as a small table that is joined to the points, never a window over the cluster, which
would push a whole cluster through one task.

Two guards keep rounding from inventing outliers, and both are exact no-ops in real arithmetic:
the threshold is never below the cluster's smallest distance (a cluster of equal distances has
none), and a cluster with ``n - 1 <= n_sigma**2`` points has none (Samuelson's inequality bounds
every z-score by ``sqrt(n - 1)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative size of the determinant, against trace squared, below which a 2x2 covariance
# matrix counts as singular.
SINGULAR_RELATIVE_DET = 1e-12


def distance_stats(scored: DataFrame, keys: Sequence[str], distance: str = "distance") -> DataFrame:
    """Per key and cluster: count, mean, population deviation, smallest and largest distance."""
    d = F.col(distance)
    return scored.groupBy(*keys, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(d).alias("mean_distance"),
        F.stddev_pop(d).alias("stddev_distance"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
    )


def threshold_expr(n_sigma: float | Column = 2.0) -> Column:
    """Threshold from the statistics columns: ``mean + n_sigma * stddev``, floored at the minimum."""
    n_sigma = n_sigma if isinstance(n_sigma, Column) else F.lit(float(n_sigma))
    raw = F.col("mean_distance") + n_sigma * F.col("stddev_distance")
    return F.greatest(raw, F.col("min_distance"))


def can_flag_expr(n_sigma: float | Column = 2.0) -> Column:
    """False for clusters too small for any point to exceed ``n_sigma`` deviations."""
    n_sigma = n_sigma if isinstance(n_sigma, Column) else F.lit(float(n_sigma))
    return (F.col("n_points") - F.lit(1)).cast("double") > n_sigma * n_sigma


def outlier_expr(distance: Column, threshold: Column, can_flag: Column) -> Column:
    return F.coalesce(can_flag & (distance > threshold), F.lit(False))


def thresholds(stats: DataFrame, keys: Sequence[str], n_sigma: float = 2.0) -> DataFrame:
    """Per key and cluster: ``threshold`` and ``can_flag`` ready to join onto scored points."""
    return stats.select(
        *keys,
        "cluster_id",
        threshold_expr(n_sigma).alias("threshold"),
        can_flag_expr(n_sigma).alias("can_flag"),
    )


def covariance_stats(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and cluster: sample variances and covariance of (sx, sy); 0 for a one-point cluster."""
    return points.groupBy(*keys, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.var_samp("sx"), F.lit(0.0)).alias("var_x"),
        F.coalesce(F.var_samp("sy"), F.lit(0.0)).alias("var_y"),
        F.coalesce(F.covar_samp("sx", "sy"), F.lit(0.0)).alias("cov_xy"),
    )


def with_determinant(cov: DataFrame) -> DataFrame:
    return cov.withColumn("det", F.col("var_x") * F.col("var_y") - F.col("cov_xy") * F.col("cov_xy"))


def pseudo_inverse(cov: DataFrame) -> DataFrame:
    """Adds the Moore-Penrose pseudo-inverse (p_xx, p_xy, p_yy) of each 2x2 covariance matrix.

    Regular matrices get the closed-form inverse. A singular one (det <= 1e-12 * trace^2) is
    treated as rank one, whose pseudo-inverse is S / trace^2; the zero matrix maps to zero.
    """
    vx, vy, c = F.col("var_x"), F.col("var_y"), F.col("cov_xy")
    trace = vx + vy
    det = vx * vy - c * c
    tr2 = trace * trace
    singular = det <= F.lit(SINGULAR_RELATIVE_DET) * tr2
    zero = tr2 == F.lit(0.0)

    def pick(regular: Column, rank_one: Column) -> Column:
        return F.when(zero, F.lit(0.0)).when(singular, rank_one / tr2).otherwise(regular / det)

    return cov.select(
        "*",
        pick(vy, vx).alias("p_xx"),
        pick(-c, c).alias("p_xy"),
        pick(vx, vy).alias("p_yy"),
    )


def mahalanobis_expr(dx: Column, dy: Column) -> Column:
    """sqrt(max(0, d' P d)) for d = (dx, dy) and pseudo-inverse columns p_xx, p_xy, p_yy."""
    q = F.col("p_xx") * dx * dx + F.lit(2.0) * F.col("p_xy") * dx * dy + F.col("p_yy") * dy * dy
    return F.sqrt(F.greatest(q, F.lit(0.0)))
