"""Jobs over the point log: preparation, the three detectors, and the reports built on them.

Every function takes a session and the folder holding the tables and returns a DataFrame.
Per-set work never funnels a set through one task: models are grouped aggregations with
map-side partial results, joined back as small tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farpoint.functions.values import usable, utc_day, zero_signless
from farpoint.operators import kmeans as km
from farpoint.operators import neighbors as nb
from farpoint.operators import points as pts
from farpoint.operators import scoring as sc
from farpoint.plans import detect, sinks
from farpoint.session import scratch_path
from farpoint.sources import csv as csvio
from farpoint.sources import tables

GROUP = "set_id"
KEY = "point_id"
DETECT_COLUMNS = ["set_id", "point_id", "x", "y", "was_imputed", "cluster_id", "distance", "threshold", "is_outlier"]
N_SIGMAS = [1.0, 1.5, 2.0, 2.5, 3.0]
SWEEP_RADII = [0.05, 0.1, 0.2, 0.4]
COST_KS = list(range(2, 9))
GRID_SIDE = 0.1
TOP_N = 10
# Points measured before this instant train the frozen models; later points are scored.
TRAINING_CUTOFF = "2026-03-01T00:00:00Z"


def latest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pts.current_points(tables.raw_points(spark, tables_dir))


def stored_latest_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest points, written once to the shared folder for jobs that go through them several times."""
    cur = latest_points(spark, tables_dir).select(GROUP, KEY, "x", "y", "observed_at")
    return sinks.store(spark, cur, scratch_path(spark, "latest-points"))


def _prepared(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (), complete: bool = False) -> detect.Prepared:
    cur = latest_points(spark, tables_dir).select(GROUP, KEY, "x", "y", *extra)
    if complete:
        cur = pts.complete_only(cur)
    return detect.prepare(cur, GROUP, KEY)


def _clustered(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = (), complete: bool = False) -> detect.Clustering:
    return detect.cluster(_prepared(spark, tables_dir, extra, complete))


# --- preparation -------------------------------------------------------------------------------


def current_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each point: re-deliveries, corrections and verbatim copies resolved."""
    return latest_points(spark, tables_dir)


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: mean of each coordinate over its usable values, and how many points need filling."""
    cur = latest_points(spark, tables_dir).select(GROUP, "x", "y")
    return pts.column_means_from_stats(pts.group_value_stats(cur, GROUP), GROUP)


def impute_row_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incomplete point replaced whole by its set's mean point."""
    prep = _prepared(spark, tables_dir)
    return prep.points.select(GROUP, KEY, "x", "y", "was_imputed")


def fit_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: mean and sample deviation of each imputed coordinate."""
    cur = latest_points(spark, tables_dir).select(GROUP, "x", "y")
    scaler = pts.scaler_from_stats(pts.group_value_stats(cur, GROUP), GROUP)
    return scaler.select(GROUP, "n_points", "center_x", "spread_x", "center_y", "spread_y")


def standardize_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared point in standardized units (sx, sy)."""
    prep = _prepared(spark, tables_dir)
    return prep.points.select(GROUP, KEY, "x", "y", "was_imputed", "sx", "sy")


# --- clustering and the Euclidean detector ---------------------------------------------------


def fit_kmeans_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: five k-means centres in standardized units from the five smallest point ids."""
    cl = _clustered(spark, tables_dir)
    sizes = detect.cluster_sizes(cl)
    return sizes.select(
        GROUP, "cluster_id", "center_x", "center_y", "n_points", F.col("rounds").cast("int").alias("rounds")
    )


def _euclidean(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return detect.euclidean_flags(_clustered(spark, tables_dir, extra))


def detect_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points farther from their k-means centre than mean + 2 population deviations."""
    return _euclidean(spark, tables_dir).select(*DETECT_COLUMNS)


def cluster_distance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: the distance statistics behind the outlier threshold."""
    cl = _clustered(spark, tables_dir)
    stats = detect.cluster_stats(cl)
    return stats.df.select(
        GROUP, "cluster_id", "n_points", "mean_distance", "stddev_distance", "min_distance", "max_distance"
    )


def cluster_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: centre and threshold radius, in standardized and original units."""
    cl = _clustered(spark, tables_dir)
    scored = detect.assigned(cl)
    sizes = detect.cluster_sizes(cl, scored)
    stats = detect.cluster_stats(cl, scored)
    thr = sc.thresholds(stats.df, cl.group).select(GROUP, "cluster_id", "threshold")
    scaler = cl.prepared.model.model.df.select(
        GROUP,
        F.col("center_x").alias("scaler_x"),
        F.coalesce("spread_x", F.lit(0.0)).alias("spread_x"),
        F.col("center_y").alias("scaler_y"),
        F.coalesce("spread_y", F.lit(0.0)).alias("spread_y"),
    )
    return (
        sizes.join(thr, on=[GROUP, "cluster_id"], how="left")
        .join(scaler, on=GROUP)
        .select(
            GROUP,
            "cluster_id",
            "n_points",
            "center_x",
            "center_y",
            (F.col("center_x") * F.col("spread_x") + F.col("scaler_x")).alias("center_x_orig"),
            (F.col("center_y") * F.col("spread_y") + F.col("scaler_y")).alias("center_y_orig"),
            "threshold",
        )
    )


def count_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points examined and Euclidean outliers, the total the single-file job prints."""
    flagged = _euclidean(spark, tables_dir)
    return flagged.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if("is_outlier").alias("n_outliers")
    )


def outliers_per_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: Euclidean outliers, clusters without any omitted."""
    flagged = _euclidean(spark, tables_dir).filter(F.col("is_outlier"))
    return flagged.groupBy(GROUP, "cluster_id").agg(F.count(F.lit(1)).alias("n_outliers"))


def n_sigma_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: Euclidean outliers for threshold multipliers 1.0 to 3.0."""
    cl = _clustered(spark, tables_dir)
    scored = detect.assigned(cl)
    stats = detect.cluster_stats(cl, scored)
    st = stats.df.select(GROUP, "cluster_id", "n_points", "mean_distance", "stddev_distance", "min_distance")
    st = F.broadcast(st) if stats.small else st
    joined = scored.select(GROUP, "cluster_id", "distance").join(st.withColumnRenamed("n_points", "n_cluster"), on=[GROUP, "cluster_id"])
    flags = []
    for i, s in enumerate(N_SIGMAS):
        thr = F.greatest(F.col("mean_distance") + F.lit(s) * F.col("stddev_distance"), F.col("min_distance"))
        can = (F.col("n_cluster") - F.lit(1)).cast("double") > F.lit(s * s)
        flags.append(F.count_if(sc.outlier_expr(F.col("distance"), thr, can)).alias(f"n_{i}"))
    per_set = joined.groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_points"), *flags)
    pairs = F.array(*[F.struct(F.lit(s).alias("n_sigma"), F.col(f"n_{i}").alias("n_outliers")) for i, s in enumerate(N_SIGMAS)])
    return per_set.select(GROUP, "n_points", F.explode(pairs).alias("p")).select(
        GROUP, F.col("p.n_sigma").alias("n_sigma"), "n_points", F.col("p.n_outliers").alias("n_outliers")
    )


def top_outliers_per_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: the ten Euclidean outliers exceeding their threshold by the largest factor."""
    flagged = _euclidean(spark, tables_dir).filter(F.col("is_outlier"))
    ratio = F.col("distance") / F.col("threshold")
    w = Window.partitionBy(GROUP).orderBy(F.col("ratio").desc(), F.col(KEY).asc())
    return (
        flagged.withColumn("ratio", ratio)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= TOP_N)
        .select(GROUP, F.col("rank").cast("int").alias("rank"), KEY, "cluster_id", "x", "y", "distance", "threshold", "ratio")
    )


def distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: approximate median, 90th and 99th percentile of distance to centre."""
    scored = detect.assigned(_clustered(spark, tables_dir))
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], 10000)
    return (
        scored.groupBy(GROUP, "cluster_id")
        .agg(F.count(F.lit(1)).alias("n_points"), q.alias("q"))
        .select(
            GROUP,
            "cluster_id",
            "n_points",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def outliers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and UTC day of measurement: points and Euclidean outliers."""
    flagged = _euclidean(spark, tables_dir, extra=("observed_at",))
    return flagged.groupBy(GROUP, utc_day("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if("is_outlier").alias("n_outliers")
    )


def source_name() -> Column:
    """A sending channel without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(F.col("source"), r"\A\s+|\s+\z", ""))


def source_outlier_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sending channel (trimmed, lower-cased): sets, points and Euclidean outliers."""
    flagged = _euclidean(spark, tables_dir, extra=("source",))
    return flagged.groupBy(source_name().alias("source")).agg(
        F.count_distinct(GROUP).alias("n_sets"),
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("is_outlier").alias("n_outliers"),
    )


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and k in 2..8: the clustering cost of the fixed-start k-means."""
    prep = _prepared(spark, tables_dir)
    k_max = max(COST_KS)
    init = km.initial_centres(prep.points, [GROUP], KEY, k_max)
    init = init.withColumn("k", F.explode(F.array(*[F.lit(k) for k in COST_KS]))).filter(F.col("cluster_id") < F.col("k"))
    centres = km.fit_kmeans(prep.points, [GROUP], init, k_max, max_rounds=detect.MAX_ROUNDS, tol=detect.TOL, model_keys=[GROUP, "k"])
    scored = km.assign(prep.points, centres, [GROUP], k_max, model_keys=[GROUP, "k"])
    cost = scored.groupBy(GROUP, "k").agg(F.sum("d2").alias("cost"), F.count(F.lit(1)).alias("_n"))
    return cost.select(
        GROUP,
        F.col("k").cast("int").alias("k"),
        F.least(F.col("k").cast("long"), F.col("_n")).cast("int").alias("n_centers"),
        "cost",
    )


def kmeans_random_init_detect(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The Euclidean detector with k-means started from five randomly drawn points per set.

    The draw is seeded, so a rerun with the same seed gives the same clusters.
    """
    cl = detect.cluster(_prepared(spark, tables_dir), seed=seed)
    return detect.euclidean_flags(cl).select(*DETECT_COLUMNS)


# --- Mahalanobis and radius detectors --------------------------------------------------------


def cluster_covariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: sample covariance of standardized coordinates."""
    stats = detect.cluster_stats(_clustered(spark, tables_dir))
    return sc.with_determinant(stats.df.select(GROUP, "cluster_id", "n_points", "var_x", "var_y", "cov_xy"))


def detect_mahalanobis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points whose Mahalanobis distance to their centre exceeds mean + 2 deviations."""
    return detect.mahalanobis_flags(_clustered(spark, tables_dir)).select(*DETECT_COLUMNS)


def radius_neighbor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per point: other points of its set within 0.1 in standardized units."""
    prep = _prepared(spark, tables_dir)
    counts = nb.neighbor_counts(prep.points.select(GROUP, KEY, "sx", "sy"), [GROUP], [detect.RADIUS])
    return counts.select(GROUP, KEY, F.col("n_neighbors_0").alias("n_neighbors"))


def detect_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points with fewer than five other points within radius 0.1."""
    prep = _prepared(spark, tables_dir)
    flagged = detect.radius_flags(prep)
    return flagged.select(GROUP, KEY, "x", "y", "was_imputed", "is_outlier")


def radius_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: radius-method outliers for radii 0.05, 0.1, 0.2 and 0.4."""
    prep = _prepared(spark, tables_dir)
    flagged = nb.radius_outliers_multi(prep.points.select(GROUP, "sx", "sy"), [GROUP], SWEEP_RADII, detect.MIN_NEIGHBORS, at_once=True)
    per_set = flagged.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        *[F.count_if(f"is_outlier_{i}").alias(f"n_{i}") for i in range(len(SWEEP_RADII))],
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("radius"), F.col(f"n_{i}").alias("n_outliers")) for i, r in enumerate(SWEEP_RADII)])
    return per_set.select(GROUP, "n_points", F.explode(pairs).alias("p")).select(
        GROUP, F.col("p.radius").alias("radius"), "n_points", F.col("p.n_outliers").alias("n_outliers")
    )


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points in square cells of side 0.1 in standardized units."""
    prep = _prepared(spark, tables_dir)
    return nb.grid_cells(prep.points, [GROUP], GRID_SIDE).select(
        GROUP, F.col("cell_x").cast("long").alias("cell_x"), F.col("cell_y").cast("long").alias("cell_y"), "n_points"
    )


# --- the detectors side by side --------------------------------------------------------------


def flags_of_all_methods(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every detected point with its Euclidean, Mahalanobis and radius verdicts."""
    return all_verdicts(_clustered(spark, tables_dir, extra), extra)


def all_verdicts(cl: detect.Clustering, extra: tuple[str, ...] = ()) -> DataFrame:
    """The verdicts of all three detectors on clustered points; ``extra`` names columns to keep."""
    both = detect.both_flags(cl).select(
        GROUP,
        KEY,
        *extra,
        "x",
        "y",
        "was_imputed",
        "sx",
        "sy",
        "cluster_id",
        F.col("is_outlier").alias("euclidean_outlier"),
        F.col("m_outlier").alias("mahalanobis_outlier"),
    )
    radius = nb.radius_outliers_multi(
        cl.prepared.points.select(GROUP, "sx", "sy"), [GROUP], [detect.RADIUS], detect.MIN_NEIGHBORS, onto=both, at_once=True
    )
    return radius.select(
        GROUP,
        KEY,
        *extra,
        "x",
        "y",
        "was_imputed",
        "cluster_id",
        "euclidean_outlier",
        "mahalanobis_outlier",
        F.col("is_outlier_0").alias("radius_outlier"),
    )


def compare_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and method: points examined and outliers found."""
    flags = flags_of_all_methods(spark, tables_dir)
    per_set = flags.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("euclidean_outlier").alias("e"),
        F.count_if("mahalanobis_outlier").alias("m"),
        F.count_if("radius_outlier").alias("r"),
    )
    pairs = F.array(
        F.struct(F.lit("kmeans_euclidean").alias("method"), F.col("e").alias("n_outliers")),
        F.struct(F.lit("kmeans_mahalanobis").alias("method"), F.col("m").alias("n_outliers")),
        F.struct(F.lit("radius").alias("method"), F.col("r").alias("n_outliers")),
    )
    return per_set.select(GROUP, "n_points", F.explode(pairs).alias("p")).select(
        GROUP, F.col("p.method").alias("method"), "n_points", F.col("p.n_outliers").alias("n_outliers")
    )


def method_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: points for each combination of the three verdicts that occurs."""
    flags = flags_of_all_methods(spark, tables_dir)
    return flags.groupBy(GROUP, "euclidean_outlier", "mahalanobis_outlier", "radius_outlier").agg(
        F.count(F.lit(1)).alias("n_points")
    )


def set_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per set: registry details, point and imputed counts, outliers per method."""
    flags = flags_of_all_methods(spark, tables_dir)
    found = flags.groupBy(GROUP).agg(
        F.count_if("was_imputed").alias("n_imputed"),
        F.count_if("euclidean_outlier").alias("n_euclidean"),
        F.count_if("mahalanobis_outlier").alias("n_mahalanobis"),
        F.count_if("radius_outlier").alias("n_radius"),
    )
    counts = latest_points(spark, tables_dir).groupBy(GROUP).agg(F.count(F.lit(1)).alias("n_points"))
    registry = tables.point_sets(spark, tables_dir).select(GROUP, "set_name", "owner")
    zero = F.lit(0).cast("long")
    return (
        registry.join(counts, on=GROUP, how="full")
        .join(found, on=GROUP, how="left")
        .select(
            GROUP,
            "set_name",
            "owner",
            F.coalesce("n_points", zero).alias("n_points"),
            F.coalesce("n_imputed", zero).alias("n_imputed"),
            F.coalesce("n_euclidean", zero).alias("n_euclidean"),
            F.coalesce("n_mahalanobis", zero).alias("n_mahalanobis"),
            F.coalesce("n_radius", zero).alias("n_radius"),
        )
    )


# --- dropping instead of filling -------------------------------------------------------------


def detect_euclidean_drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Euclidean detector after removing incomplete points instead of filling them."""
    flagged = detect.euclidean_flags(_clustered(spark, tables_dir, complete=True))
    return flagged.select(GROUP, KEY, "x", "y", "cluster_id", "distance", "threshold", "is_outlier")


def imputation_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: how filling incomplete points changes the flags of the complete points."""
    filled = _euclidean(spark, tables_dir)
    dropped = detect_euclidean_drop_incomplete(spark, tables_dir).select(KEY, F.col("is_outlier").alias("dropped_flag"))
    imputed = filled.groupBy(GROUP).agg(F.count_if("was_imputed").alias("n_imputed"))
    both = filled.filter(~F.col("was_imputed")).select(GROUP, KEY, "is_outlier").join(dropped, on=KEY)
    per_set = both.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_complete"),
        F.count_if(F.col("is_outlier") & ~F.col("dropped_flag")).alias("n_flag_gained"),
        F.count_if(~F.col("is_outlier") & F.col("dropped_flag")).alias("n_flag_lost"),
    )
    return per_set.join(imputed, on=GROUP).select(
        GROUP,
        "n_complete",
        "n_imputed",
        "n_flag_gained",
        "n_flag_lost",
        (F.col("n_complete") - F.col("n_flag_gained") - F.col("n_flag_lost")).alias("n_flag_same"),
    )


# --- coordinate duplicates -------------------------------------------------------------------


def _complete_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = latest_points(spark, tables_dir).select(GROUP, "x", "y")
    return cur.filter(usable("x") & usable("y")).select(
        GROUP, zero_signless("x").alias("x"), zero_signless("y").alias("y")
    )


def duplicate_coordinate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: exact coordinate pairs shared by two or more current points."""
    return (
        _complete_current(spark, tables_dir)
        .groupBy(GROUP, "x", "y")
        .agg(F.count(F.lit(1)).alias("n_points"))
        .filter(F.col("n_points") >= 2)
    )


def approx_distinct_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set: exact point count and a HyperLogLog++ estimate of distinct coordinate pairs."""
    pairs = _complete_current(spark, tables_dir)
    return pairs.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.approx_count_distinct(F.struct("x", "y"), 0.02).alias("n_distinct_approx"),
    )


# --- jobs that write their results -----------------------------------------------------------


def all_methods_flags(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The regular batch run: every point's three verdicts, stored per set, plus counts.

    The results table is partitioned by set_id and written with dynamic partition overwrite, so
    a rerun replaces the partitions of the sets it processed and leaves all others alone. Outlier
    counts per set and method are written beside it.
    """
    out = output_dir or scratch_path(spark, "all-methods")
    stored = sinks.store(
        spark,
        sinks.balanced(flags_of_all_methods(spark, tables_dir), [GROUP], KEY),
        f"{out}/results",
        partition_by=[GROUP],
        replace_partitions=True,
    )
    counts = stored.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("euclidean_outlier").alias("n_euclidean"),
        F.count_if("mahalanobis_outlier").alias("n_mahalanobis"),
        F.count_if("radius_outlier").alias("n_radius"),
    )
    sinks.store(spark, counts, f"{out}/outlier_counts", partition_by=[GROUP], replace_partitions=True)
    return stored.select(
        GROUP,
        KEY,
        "x",
        "y",
        "was_imputed",
        "cluster_id",
        "euclidean_outlier",
        "mahalanobis_outlier",
        "radius_outlier",
    )


def export_points_by_cluster(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Euclidean results written as one folder per set and cluster, read back whole."""
    out = output_dir or scratch_path(spark, "points-by-cluster")
    rows = _euclidean(spark, tables_dir).select(GROUP, "cluster_id", KEY, "x", "y", "is_outlier")
    rows = sinks.balanced(rows, [GROUP, "cluster_id"], KEY)
    stored = sinks.store(spark, rows, f"{out}/clusters", partition_by=[GROUP, "cluster_id"])
    return stored.select(GROUP, "cluster_id", KEY, "x", "y", "is_outlier")


def results_csv_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Euclidean results written as headerless CSV per set and read back by the result reader."""
    out = output_dir or scratch_path(spark, "csv-roundtrip")
    rows = _euclidean(spark, tables_dir).select(GROUP, KEY, "x", "y", "cluster_id", "is_outlier")
    path = f"{out}/csv"
    csvio.write_results_csv(sinks.balanced(rows, [GROUP], KEY), path, fields=csvio.CLUSTERED_FIELDS, partition_by=[GROUP])
    back = csvio.read_results_csv(spark, path, clustered=True, partition_schema=f"{GROUP} bigint")
    return back.select(GROUP, "x", "y", "cluster_id", "is_outlier")


def scaled_results(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Euclidean results in standardized units, written as headerless CSV per set."""
    out = output_dir or scratch_path(spark, "scaled-results")
    rows = _euclidean(spark, tables_dir).select(GROUP, KEY, "sx", "sy", "cluster_id", "is_outlier")
    stored = sinks.store(spark, rows, f"{out}/results")
    sinks.export_csv(stored, out, ["sx", "sy", "cluster_id", "is_outlier"], [GROUP], KEY)
    return stored


# --- frozen models --------------------------------------------------------------------------


def training_cutoff():
    instant = datetime.fromisoformat(TRAINING_CUTOFF.replace("Z", "+00:00"))
    return F.timestamp_micros(F.lit(int(instant.timestamp()) * 1_000_000))


def store_model(spark: SparkSession, model: detect.FrozenModel, path: str) -> detect.FrozenModel:
    """Writes the model's parts under ``path`` and returns the model read back from there."""
    parts = {}
    for name in ("prep", "centres", "thresholds"):
        settled = getattr(model, name)
        settled.df.write.mode("errorifexists").parquet(f"{path}/{name}")
        parts[name] = detect.settle(spark.read.parquet(f"{path}/{name}"))
    return detect.FrozenModel(parts["prep"], parts["centres"], parts["thresholds"], model.group, model.k)


def _fit_before_cutoff(spark: SparkSession, latest: DataFrame, model_dir: str) -> detect.FrozenModel:
    training = latest.filter(F.col("observed_at") < training_cutoff()).select(GROUP, KEY, "x", "y")
    return store_model(spark, detect.fit_frozen(training, GROUP, KEY), model_dir)


def frozen_set_model(spark: SparkSession, tables_dir: str, model_dir: str) -> detect.FrozenModel:
    """Fits the per-set Euclidean models on points measured before the cutoff and stores them."""
    return _fit_before_cutoff(spark, latest_points(spark, tables_dir), model_dir)


def _score_after_cutoff(spark: SparkSession, latest: DataFrame, output_dir: str | None) -> DataFrame:
    out = output_dir or scratch_path(spark, "frozen-model")
    model = _fit_before_cutoff(spark, latest, f"{out}/model")
    later = latest.filter(F.col("observed_at") >= training_cutoff()).select(GROUP, KEY, "x", "y")
    return detect.score_frozen(later, model).select(*DETECT_COLUMNS)


def score_with_frozen_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Scores points measured from the cutoff on against models fitted on earlier points."""
    return _score_after_cutoff(spark, stored_latest_points(spark, tables_dir), output_dir)


def sample_fit_detect(spark: SparkSession, tables_dir: str, seed: int = 7, sample_size: int = 2000) -> DataFrame:
    """Fits fill values, scaler, centres and thresholds on a random sample of each set, then
    flags every point of the set with that model.

    Each set is sampled at a rate aimed at ``sample_size`` points (smaller sets are used whole), with a
    seeded hash of the point id, so a rerun draws the same sample.
    """
    cur = stored_latest_points(spark, tables_dir).select(GROUP, KEY, "x", "y")
    sizes = detect.settle(cur.groupBy(GROUP).agg(F.count(F.lit(1)).alias("_n")))
    rate = F.least(F.lit(1.0), F.lit(float(sample_size)) / F.col("_n"))
    draw = F.xxhash64(F.lit(seed), F.col(KEY)).cast("double") / F.lit(2.0**64) + 0.5
    sample = cur.join(sizes.joinable(), on=GROUP).filter(draw < rate).drop("_n")
    model = detect.fit_frozen(sample, GROUP, KEY)
    return detect.score_frozen(cur, model).select(*DETECT_COLUMNS)


# --- how stable the verdicts are -------------------------------------------------------------

MARGINS = [0.01, 0.05, 0.10]


def threshold_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per set and cluster: points whose distance lies within 1%, 5% and 10% of the threshold.

    Points this close to the threshold change verdict when the data or the fit moves a little,
    so large counts mark clusters whose flags are fragile. Counted on both sides of the
    threshold, outliers and inliers alike, in one pass over the Euclidean results.
    """
    flagged = _euclidean(spark, tables_dir)
    gap = F.abs(F.col("distance") - F.col("threshold"))
    within = [
        F.count_if(gap <= F.lit(m) * F.col("threshold")).alias(f"n_within_{int(round(m * 100))}pct")
        for m in MARGINS
    ]
    return flagged.groupBy(GROUP, "cluster_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.first("threshold").alias("threshold"),
        F.count_if("is_outlier").alias("n_outliers"),
        *within,
    )


def frozen_model_drift(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per set: how the verdicts on points measured from the cutoff on differ between the frozen
    model and the detector refitted on all points, to judge when frozen models need refitting.

    One row per set with scored points: n_points, n_outliers_frozen, n_outliers_refit and
    n_changed, the points whose verdict differs.
    """
    latest = stored_latest_points(spark, tables_dir)
    frozen = _score_after_cutoff(spark, latest, output_dir).select(GROUP, KEY, F.col("is_outlier").alias("frozen_flag"))
    prepared = detect.prepare(latest.select(GROUP, KEY, "x", "y"), GROUP, KEY)
    refit = detect.euclidean_flags(detect.cluster(prepared)).select(KEY, F.col("is_outlier").alias("refit_flag"))
    both = frozen.join(refit, on=KEY)
    return both.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if("frozen_flag").alias("n_outliers_frozen"),
        F.count_if("refit_flag").alias("n_outliers_refit"),
        F.count_if(F.col("frozen_flag") != F.col("refit_flag")).alias("n_changed"),
    )
