"""The three detectors over a table of prepared points, as DataFrame-in, DataFrame-out steps.

``prepare`` fills and standardizes points per group, ``cluster`` fits the per-group k-means
centres, and the ``*_flags`` functions score every point. Each works for sets of the point log
(group ``set_id``, key ``point_id``) and for uploaded files (group ``file_id``, key ``line_no``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.values import scaled, usable
from farpoint.operators import kmeans as km
from farpoint.operators import scoring as sc
from farpoint.operators.models import Settled, settle
from farpoint.operators.neighbors import radius_outliers
from farpoint.operators.points import PreparedModel, complete_only, fit_preparation, impute_and_scale

K = 5
N_SIGMA = 2.0
MAX_ROUNDS = 20
TOL = 1e-4
RADIUS = 0.1
MIN_NEIGHBORS = 5


@dataclass
class Prepared:
    points: DataFrame  # group, key, passthrough columns, x, y, was_imputed, sx, sy (persisted)
    model: PreparedModel
    group: str
    key: str

    def release(self) -> None:
        """Drops the cached points, once nothing is to be computed from them any more."""
        self.points.unpersist()


def prepare(points: DataFrame, group: str = "set_id", key: str = "point_id") -> Prepared:
    """Fill incomplete points with their group's mean point and standardize both axes.

    The input is cached while the fill values and scaler are fitted, so its upstream work (for
    the point log, the shuffle that keeps each point's latest version) runs once; the
    standardized table is then cached from it and the input released. Lost cache blocks are
    recomputed from lineage.
    """
    source = points.persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_preparation(source, group)
    std = impute_and_scale(source, model).persist(StorageLevel.MEMORY_AND_DISK)
    std.count()
    source.unpersist()
    return Prepared(std, model, group, key)


@dataclass
class Clustering:
    prepared: Prepared
    centres: Settled  # group, cluster_id, center_x, center_y, rounds
    k: int

    @property
    def group(self) -> list[str]:
        return [self.prepared.group]


def standardized_centres(centres: DataFrame, prepared: Prepared) -> DataFrame:
    """Centres ``(group, cluster_id, x, y)`` in original units, in the units of the prepared points."""
    scale = prepared.model.model.df.select(prepared.group, "center_x", "spread_x", "center_y", "spread_y")
    scale = F.broadcast(scale) if prepared.model.model.small else scale
    return centres.join(scale, prepared.group).select(
        prepared.group,
        "cluster_id",
        *[scaled(F.col(c), F.col(f"center_{c}"), F.col(f"spread_{c}")).alias(f"center_{c}") for c in ("x", "y")],
    )


def original_centres(cl: Clustering) -> DataFrame:
    """The fitted centres ``(group, cluster_id, x, y)`` in original units."""
    group, model = cl.prepared.group, cl.prepared.model.model
    scale = model.df.select(group, *[F.col(f"{part}_{c}").alias(f"_{part}_{c}") for part in ("center", "spread") for c in ("x", "y")])
    scale = F.broadcast(scale) if model.small else scale
    back = [(F.col(f"center_{c}") * F.coalesce(f"_spread_{c}", F.lit(0.0)) + F.col(f"_center_{c}")).alias(c) for c in ("x", "y")]
    return cl.centres.df.join(scale, group).select(group, "cluster_id", *back)


def cluster(
    prepared: Prepared,
    k: int = K,
    seed: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    tol: float = TOL,
    initial_centers: DataFrame | None = None,
    starts: int = 1,
) -> Clustering:
    """Fit k centres per group from the fixed start, or from a seeded random one.

    ``initial_centers`` holds ``(group, cluster_id, x, y)`` in original units, with ids below k;
    groups without a row there start as usual. With ``starts`` above one, that many random, well-spread
    starts are fitted and each group keeps the cheapest fit.
    """
    group = [prepared.group]
    if starts > 1:
        seed = 42 if seed is None else seed
        best = km.fit_best_start(prepared.points, group, prepared.key, k, starts, seed, max_rounds, tol)
        return Clustering(prepared, Settled(best.df.drop("n_points", "cost"), best.small), k)
    init = km.initial_centres(prepared.points, group, prepared.key, k, seed=seed)
    if initial_centers is not None:
        given = settle(standardized_centres(initial_centers, prepared)).df
        init = init.join(given.select(*group).distinct(), group, "left_anti").unionByName(given)
    centres = km.fit_kmeans(prepared.points, group, init, k, max_rounds=max_rounds, tol=tol)
    return Clustering(prepared, centres, k)


def assigned(cl: Clustering) -> DataFrame:
    """Every prepared point with its nearest final centre and Euclidean ``distance`` to it."""
    scored = km.assign(cl.prepared.points, cl.centres, cl.group, cl.k)
    return scored.withColumn("distance", F.sqrt("d2")).drop("d2")


def cluster_sizes(cl: Clustering, scored: DataFrame | None = None) -> DataFrame:
    """The fitted centres with ``n_points``, the points whose nearest final centre each is."""
    scored = scored if scored is not None else assigned(cl)
    counts = scored.groupBy(*cl.group, "cluster_id").agg(F.count(F.lit(1)).alias("n_points"))
    return (
        cl.centres.df.join(counts, on=[*cl.group, "cluster_id"], how="left")
        .withColumn("n_points", F.coalesce("n_points", F.lit(0).cast("long")))
    )


def cluster_stats(cl: Clustering, scored: DataFrame | None = None) -> Settled:
    """Per group and cluster: Euclidean distance statistics and the coordinate covariance."""
    scored = scored if scored is not None else assigned(cl)
    d = F.col("distance")
    stats = scored.groupBy(*cl.group, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.avg(d).alias("mean_distance"),
        F.stddev_pop(d).alias("stddev_distance"),
        F.min(d).alias("min_distance"),
        F.max(d).alias("max_distance"),
        F.coalesce(F.var_samp("sx"), F.lit(0.0)).alias("var_x"),
        F.coalesce(F.var_samp("sy"), F.lit(0.0)).alias("var_y"),
        F.coalesce(F.covar_samp("sx", "sy"), F.lit(0.0)).alias("cov_xy"),
    )
    return settle(stats)


def euclidean_flags(cl: Clustering, stats: Settled | None = None, n_sigma: float = N_SIGMA) -> DataFrame:
    """Prepared points with ``cluster_id``, ``distance``, ``threshold`` and ``is_outlier``."""
    scored = assigned(cl)
    stats = stats or cluster_stats(cl, scored)
    thr = sc.thresholds(stats.df, cl.group, n_sigma)
    thr = F.broadcast(thr) if stats.small else thr
    out = scored.join(thr, on=[*cl.group, "cluster_id"])
    return out.withColumn(
        "is_outlier", sc.outlier_expr(F.col("distance"), F.col("threshold"), F.col("can_flag"))
    ).drop("can_flag")


def mahalanobis_scored(cl: Clustering, stats: Settled) -> DataFrame:
    """Prepared points with ``cluster_id`` and Mahalanobis ``distance`` to their final centre."""
    inv = sc.pseudo_inverse(stats.df.select(*cl.group, "cluster_id", "var_x", "var_y", "cov_xy"))
    inv = inv.select(*cl.group, "cluster_id", "p_xx", "p_xy", "p_yy")
    inv = F.broadcast(inv) if stats.small else inv
    scored = km.assign(cl.prepared.points, cl.centres, cl.group, cl.k).join(inv, on=[*cl.group, "cluster_id"])
    dist = sc.mahalanobis_expr(F.col("sx") - F.col("center_x"), F.col("sy") - F.col("center_y"))
    return scored.withColumn("distance", dist).drop("p_xx", "p_xy", "p_yy")


def mahalanobis_flags(cl: Clustering, stats: Settled | None = None, n_sigma: float = N_SIGMA) -> DataFrame:
    """Like ``euclidean_flags`` with the Mahalanobis distance within each cluster."""
    stats = stats or cluster_stats(cl)
    scored = mahalanobis_scored(cl, stats).drop("d2")
    mstats = settle(sc.distance_stats(scored, cl.group))
    thr = sc.thresholds(mstats.df, cl.group, n_sigma)
    thr = F.broadcast(thr) if mstats.small else thr
    out = scored.join(thr, on=[*cl.group, "cluster_id"])
    return out.withColumn(
        "is_outlier", sc.outlier_expr(F.col("distance"), F.col("threshold"), F.col("can_flag"))
    ).drop("can_flag")


def radius_flags(
    prepared: Prepared, radius: float = RADIUS, min_neighbors: int = MIN_NEIGHBORS, onto: DataFrame | None = None
) -> DataFrame:
    """Prepared points (or ``onto``) with ``is_outlier``: fewer than ``min_neighbors`` neighbours."""
    return radius_outliers(prepared.points, [prepared.group], radius, min_neighbors, onto=onto, at_once=True)


def both_flags(cl: Clustering, n_sigma: float = N_SIGMA) -> DataFrame:
    """Prepared points with the Euclidean and the Mahalanobis verdict from one clustering.

    Adds ``cluster_id``, ``distance``/``threshold``/``is_outlier`` (Euclidean) and
    ``m_distance``/``m_threshold``/``m_outlier`` (Mahalanobis). Three passes over the points:
    Euclidean statistics with the covariance, Mahalanobis statistics, and the output itself.
    """
    stats = cluster_stats(cl)
    m_scored = mahalanobis_scored(cl, stats)
    mstats = settle(sc.distance_stats(m_scored, cl.group))
    keys = [*cl.group, "cluster_id"]
    e_thr = sc.thresholds(stats.df, cl.group, n_sigma)
    e_thr = F.broadcast(e_thr) if stats.small else e_thr
    m_thr = sc.thresholds(mstats.df, cl.group, n_sigma).select(
        *keys, F.col("threshold").alias("m_threshold"), F.col("can_flag").alias("m_can_flag")
    )
    m_thr = F.broadcast(m_thr) if mstats.small else m_thr
    out = (
        m_scored.withColumnRenamed("distance", "m_distance")
        .withColumn("distance", F.sqrt("d2"))
        .drop("d2")
        .join(e_thr, on=keys)
        .join(m_thr, on=keys)
    )
    return out.select(
        "*",
        sc.outlier_expr(F.col("distance"), F.col("threshold"), F.col("can_flag")).alias("is_outlier"),
        sc.outlier_expr(F.col("m_distance"), F.col("m_threshold"), F.col("m_can_flag")).alias("m_outlier"),
    ).drop("can_flag", "m_can_flag")


@dataclass
class FrozenModel:
    """Everything needed to score new points without refitting, one small table per part.

    ``prep``: group, mean_x, mean_y (fill values) and center/spread of each axis (scaler).
    ``centres``: group, cluster_id, center_x, center_y. ``thresholds``: group, cluster_id,
    threshold (null for a centre that had no training points).
    """

    prep: Settled
    centres: Settled
    thresholds: Settled
    group: str
    k: int


def freeze(cl: Clustering, stats: Settled | None = None) -> FrozenModel:
    """The model behind the Euclidean verdicts of a clustering, ready to score other points."""
    group = cl.prepared.group
    thr = sc.thresholds((stats or cluster_stats(cl)).df, cl.group).select(group, "cluster_id", "threshold")
    every = cl.centres.df.select(group, "cluster_id").join(thr, on=[group, "cluster_id"], how="left")
    return FrozenModel(cl.prepared.model.model, cl.centres, settle(every), group, cl.k)


def fit_frozen(points: DataFrame, group: str = "set_id", key: str = "point_id", k: int = K) -> FrozenModel:
    """Fits fill values, scaler, fixed-start centres and per-cluster thresholds on ``points``."""
    prepared = prepare(points, group, key)
    model = freeze(cluster(prepared, k=k))
    if model.centres.small and model.thresholds.small:
        prepared.release()
    return model


def score_frozen(points: DataFrame, model: FrozenModel) -> DataFrame:
    """Scores points against a frozen model: fill, scale, nearest centre, distance, verdict.

    Points of groups without a model get no row. A point is an outlier when its distance
    exceeds the threshold of its centre; a centre without threshold flags nothing.
    """
    g = model.group
    prepared = impute_and_scale(points, PreparedModel(stats=None, model=model.prep, group=g))
    scored = km.assign(prepared, model.centres, [g], model.k)
    thr = model.thresholds.df
    thr = F.broadcast(thr) if model.thresholds.small else thr
    out = scored.withColumn("distance", F.sqrt("d2")).drop("d2").join(thr, on=[g, "cluster_id"], how="left")
    return out.withColumn("is_outlier", F.coalesce(F.col("distance") > F.col("threshold"), F.lit(False)))


# --- one-call detectors for any table of points ----------------------------------------------


def _points_frame(points: DataFrame, group: str | None, key: str | None, cols: tuple[str, str]) -> tuple[DataFrame, str, str]:
    """Adds a constant group and a row key when the caller has none, and names the coordinates."""
    df = points
    if cols != ("x", "y"):
        df = df.withColumnRenamed(cols[0], "x").withColumnRenamed(cols[1], "y")
    if group is None:
        df, group = df.withColumn("_group", F.lit(0).cast("long")), "_group"
    if key is None:
        df, key = df.withColumn("_key", F.monotonically_increasing_id()), "_key"
    return df, group, key


def _centres_frame(centres: DataFrame | None, group: str | None) -> DataFrame | None:
    return centres.withColumn("_group", F.lit(0).cast("long")) if centres is not None and group is None else centres


def detect_euclidean(
    points: DataFrame,
    group: str | None = None,
    key: str | None = None,
    cols: tuple[str, str] = ("x", "y"),
    k: int = K,
    n_sigma: float = N_SIGMA,
    seed: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    tol: float = TOL,
    initial_centers: DataFrame | None = None,
    starts: int = 1,
) -> DataFrame:
    """Flags points farther from their k-means centre than mean + n_sigma deviations.

    ``group`` names the column whose values get separate models (None: one model for the whole
    table); ``key`` orders the points for the fixed start (None: a generated row id). With a
    ``seed`` the start is drawn at random. Fitting ends after ``max_rounds`` rounds, or once no
    centre moves more than ``tol``. ``initial_centers`` (the group column if any, ``cluster_id``, ``x``
    and ``y`` in the points' own units) sets the start, and ``starts`` above one keeps the best of as many.
    """
    df, g, kk = _points_frame(points, group, key, cols)
    initial_centers = _centres_frame(initial_centers, group)
    cl = cluster(prepare(df, g, kk), k, seed, max_rounds, tol, initial_centers, starts)
    return euclidean_flags(cl, n_sigma=n_sigma)


def detect_mahalanobis(
    points: DataFrame,
    group: str | None = None,
    key: str | None = None,
    cols: tuple[str, str] = ("x", "y"),
    k: int = K,
    n_sigma: float = N_SIGMA,
    seed: int | None = None,
    max_rounds: int = MAX_ROUNDS,
    tol: float = TOL,
    initial_centers: DataFrame | None = None,
    starts: int = 1,
) -> DataFrame:
    """Flags points whose Mahalanobis distance to their centre exceeds mean + n_sigma deviations.

    Takes the arguments of ``detect_euclidean``.
    """
    df, g, kk = _points_frame(points, group, key, cols)
    initial_centers = _centres_frame(initial_centers, group)
    cl = cluster(prepare(df, g, kk), k, seed, max_rounds, tol, initial_centers, starts)
    return mahalanobis_flags(cl, n_sigma=n_sigma)


def detect_radius(
    points: DataFrame,
    radius: float,
    min_neighbors: int,
    group: str | None = None,
    key: str | None = None,
    cols: tuple[str, str] = ("x", "y"),
    scale: bool = True,
) -> DataFrame:
    """Flags points with fewer than ``min_neighbors`` others within ``radius``, in standardized units.

    Without ``scale`` distances are in the points' own units and nothing is filled in: a point with a
    coordinate that is null, NaN or infinite has no neighbours and is nobody's.
    """
    df, g, kk = _points_frame(points, group, key, cols)
    if scale:
        return radius_flags(prepare(df, g, kk), radius=radius, min_neighbors=min_neighbors)
    df = df.withColumn("sx", F.col("x")).withColumn("sy", F.col("y")).persist(StorageLevel.MEMORY_AND_DISK)
    flagged = radius_outliers(complete_only(df), [g], radius, min_neighbors, onto=df)
    lone = ~(usable("x") & usable("y"))
    return flagged.withColumn("is_outlier", F.col("is_outlier") | (lone & F.lit(min_neighbors > 0))).drop("sx", "sy")
