"""Jobs that judge the models, against the straightforward versions in ``tests/brute.py``."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farpoint.operators import kmeans as km
from farpoint.operators import models
from farpoint.operators import points as pts
from farpoint.plans import detect
from farpoint.plans import result_queries as rq
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def raw(tables_dir):
    return pd.read_parquet(os.path.join(tables_dir, "raw_points.parquet"))


@pytest.fixture(scope="module")
def prepared(raw):
    return brute.prepare(brute.current_points(raw)[["set_id", "point_id", "x", "y"]])


@pytest.fixture(scope="module")
def log_models(raw):
    """Per set: column means, scaler, final centres and thresholds of the Euclidean detector."""
    return {g: brute.euclidean_model(p) for g, p in brute.current_points(raw).groupby("set_id") if brute.usable(p.x).any() and brute.usable(p.y).any()}


@pytest.mark.parametrize("seed", range(5))
def test_five_tight_groups_get_a_centre_each(spark, seed):
    rng = np.random.default_rng(seed)
    middles = [(0, 0), (900, 0), (0, 900), (900, 900), (400, -700)]
    rows = [(1, i, *map(float, rng.normal(middles[i % 5], 1.0))) for i in range(500)]
    rows += [(2, i, 7.0, 7.0) for i in range(10)] + [(3, 0, 1.0, 2.0), (3, 1, 3.0, 4.0)]
    points = spark.createDataFrame(rows, "set_id long, point_id long, x double, y double")
    prep = detect.prepare(points)
    best = km.fit_best_start(prep.points, ["set_id"], "point_id", 5, starts=10, seed=seed).df.toPandas()
    assert sorted(best[best.set_id == 1].n_points) == [100] * 5
    assert list(best[best.set_id == 2].n_points) == [10]
    assert sorted(best[best.set_id == 3].n_points) == [1, 1]


def test_a_round_over_many_groups_moves_no_points(spark, monkeypatch):
    """Beyond the broadcast bound, points are laid out once and only centres and sums are exchanged."""
    monkeypatch.setattr(models, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(km, "SPOTS_PER_SLOT", 50)
    points = spark.range(4000).select((F.col("id") % 7).alias("g"), F.rand(1).alias("sx"), F.rand(2).alias("sy"))
    spots, slots = km._laid_out(points, ["g"])
    assert {r["_slots"] for r in slots.collect()} == {math.ceil(4000 / 7 / 50)}
    wide = spots.groupBy("g", "_slot").agg(F.max("sx").alias("c0_x"), F.max("sy").alias("c0_y"))
    sums = km._RoundPlan(1, ["g"], weighted=True).sums_for(spots, ["g", "_slot"], wide.hint("shuffle_hash"))
    plan = sums._jdf.queryExecution().sparkPlan().toString()
    assert "InMemoryTableScan" in plan
    executed = sums._jdf.queryExecution().executedPlan().toString()
    assert executed.split("InMemoryRelation")[0].count("Exchange hashpartitioning") == 1  # that of the sums
    assert sums.agg(F.sum("_n")).first()[0] == 4000


def test_first_versions_may_name_another_set(spark):
    rows = [(1, 7, 1.0, 5.0, 10), (1, 8, 2.0, 5.0, 20), (2, 7, 0.0, 1.0, 5), (2, 7, -0.0, 1.0, 6), (3, 7, None, 1.0, 5), (3, 7, float("nan"), 1.0, 5)]
    log = spark.createDataFrame(rows, "point_id long, set_id long, x double, y double, received_at long")
    log = log.withColumn("observed_at", F.lit(None).cast("timestamp")).withColumn("source", F.lit("s"))
    found = {r.point_id: r for r in pts.current_points(pts.with_first_versions(log), keep=["first", "corrected"]).collect()}
    assert (found[1].set_id, found[1].first.set_id, found[1].first.x, found[1].corrected) == (8, 7, 1.0, True)
    assert not found[2].corrected
    assert found[3].corrected and found[3].first.x is None


def test_reruns_of_earlier_jobs(spark, tables_dir):
    rows = rq.parse_result_lines(spark, tables_dir).filter("units = 'original'").toPandas().sort_values(["part_file", "line_no"])
    rows["place"] = rows.groupby("run_id").cumcount()
    got = rq.rerun_result_jobs(spark, tables_dir).toPandas().set_index("run_id")
    std = brute.prepare(rows.drop(columns=["cluster_id"]).rename(columns={"is_outlier": "before"}), "run_id")
    assert set(got.index) == set(std.run_id)
    for run_id, p in std.groupby("run_id"):
        p, method = p.reset_index(drop=True), p.method.iloc[0]
        if method == "radius":
            p["is_outlier"] = brute.neighbor_counts(p, 0.1, "run_id") < 5
        else:
            p = {"kmeans_euclidean": brute.detect_euclidean, "kmeans_mahalanobis": brute.detect_mahalanobis}[method](p, "run_id", "place")
        row = got.loc[run_id]
        expected = (len(p), p.before.sum(), p.is_outlier.sum(), (p.before != p.is_outlier).sum())
        assert (row.n_points, row.n_outliers_before, row.n_outliers_now, row.n_changed) == expected


def test_radius_flags_in_units_as_written(spark, tables_dir):
    rows = rq.parse_result_lines(spark, tables_dir).filter("units = 'scaled'").toPandas()
    rows["expected"] = brute.neighbor_counts(rows.rename(columns={"x": "sx", "y": "sy"}), 0.1, "run_id") < 5
    key = ["run_id", "part_file", "line_no"]
    both = rq.radius_flags_as_written(spark, tables_dir).toPandas().merge(rows, on=key)
    assert len(both) == len(rows)
    assert (both.radius_outlier == both.expected).all() and (both.is_outlier_x == both.is_outlier_y).all()


def test_unscaled_radius_with_infinite_and_very_distant_points(spark):
    rows = [(i, math.inf, 1.0) for i in range(8)] + [(10 + i, 1e300 * (1 + i), 1.0) for i in range(8)]
    rows += [(20 + i, 1e300, 1.05) for i in range(4)] + [(30 + i, 2.0 + 0.01 * i, 1.0) for i in range(6)] + [(40, None, 1.0)]
    points = spark.createDataFrame(rows, "id long, x double, y double")
    flags = {r.id: r.is_outlier for r in detect.detect_radius(points, 0.1, 4, key="id", scale=False).collect()}
    inliers = {10, *range(20, 24), *range(30, 36)}
    assert {i for i, flag in flags.items() if not flag} == inliers and len(flags) == len(rows)


def test_detectors_take_starting_centres(spark):
    rows = [(i, float(i % 2) * 100 + i % 7, 1.0 + i % 5) for i in range(60)]
    points = spark.createDataFrame(rows, "id long, x double, y double")
    start = spark.createDataFrame([(0, 100.0, 3.0), (1, 0.0, 3.0)], "cluster_id int, x double, y double")
    found = detect.detect_euclidean(points, key="id", k=2, initial_centers=start).toPandas()
    assert ((found.cluster_id == 0) == (found.x > 50)).all()
    assert detect.detect_mahalanobis(points, key="id", k=2, starts=4).select("cluster_id").distinct().count() == 2
