"""Model tables too large to broadcast take the checkpointed, shuffle-joined path."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farpoint.operators import kmeans as km
from farpoint.operators import models
from farpoint.plans import point_queries as pq


def test_unbroadcast_models_give_the_same_flags(spark, small_dir, monkeypatch):
    small = pq.detect_euclidean(spark, small_dir).toPandas().set_index("point_id").sort_index()
    monkeypatch.setattr(models, "MAX_BROADCAST_ROWS", 1)
    large = pq.detect_euclidean(spark, small_dir).toPandas().set_index("point_id").sort_index()
    assert list(large.index) == list(small.index)
    assert (large.cluster_id == small.cluster_id).all()
    assert (large.is_outlier == small.is_outlier).all()
    assert np.allclose(large.distance, small.distance, rtol=1e-12)


def test_unbroadcast_centres_give_the_same_rounds(spark, small_dir, monkeypatch):
    small = pq.fit_kmeans_fixed_start(spark, small_dir).toPandas().sort_values(["set_id", "cluster_id"])
    monkeypatch.setattr(models, "MAX_BROADCAST_ROWS", 1)
    large = pq.fit_kmeans_fixed_start(spark, small_dir).toPandas().sort_values(["set_id", "cluster_id"])
    assert (large.rounds.to_numpy() == small.rounds.to_numpy()).all()
    assert np.allclose(large[["center_x", "center_y"]].to_numpy(), small[["center_x", "center_y"]].to_numpy(), rtol=1e-12)


@pytest.mark.parametrize("limit", [0, 150, 100_000])
def test_small_groups_are_fitted_within_tasks(spark, monkeypatch, limit):
    """Only groups above the limit take part in rounds over all tasks; every group gets the same centres either way."""
    rng = np.random.default_rng(5)
    sizes = {1: 400, 2: 120, 3: 3, 4: 1, 5: 151, 6: 40}
    rows = [(g, i, *map(float, rng.normal(i % 4, 0.4, 2) if g != 6 else (1.0, 1.0))) for g, n in sizes.items() for i in range(n)]
    points = spark.createDataFrame(rows, "g long, key long, sx double, sy double").persist()
    columns = ["g", "start", "cluster_id"]
    start = km.spread_starts(points, ["g"], "key", 5, 3, seed=1).df
    fit = lambda: km.fit_kmeans(points, ["g"], start, 5, model_keys=["g", "start"]).df.toPandas().set_index(columns).sort_index()
    expected = fit()
    shared = []
    in_rounds = km._fit_distributed
    monkeypatch.setattr(km, "_fit_distributed", lambda pts, *rest: shared.extend(r.g for r in pts.select("g").distinct().collect()) or in_rounds(pts, *rest))
    monkeypatch.setattr(models, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(km, "POINTS_PER_FIT", limit, raising=False)
    monkeypatch.setattr(km, "POINTS_PER_BUNDLE", 200, raising=False)
    got = fit()
    assert sorted(shared) == [g for g, n in sizes.items() if n > limit]
    assert list(got.index) == list(expected.index)
    assert (got.rounds == expected.rounds).all()
    assert np.allclose(got[["center_x", "center_y"]], expected[["center_x", "center_y"]], rtol=1e-12, atol=1e-12)


def test_many_small_groups_share_one_pass_over_the_points(spark, monkeypatch):
    """Their centres may be few enough to broadcast; still no round is a job of its own."""
    points = spark.range(3000).select((F.col("id") % 300).alias("g"), F.col("id").alias("key"), F.rand(1).alias("sx"), F.rand(2).alias("sy")).persist()
    start = km.initial_centres(points, ["g"], "key", 5)
    monkeypatch.setattr(km, "GROUPS_PER_ROUND", 300, raising=False)
    expected = km.fit_kmeans(points, ["g"], start, 5).df.toPandas().sort_values(["g", "cluster_id"])
    monkeypatch.setattr(km, "GROUPS_PER_ROUND", 299, raising=False)
    monkeypatch.delattr(km, "_fit_on_driver")
    fitted = km.fit_kmeans(points, ["g"], start, 5)
    got = fitted.df.toPandas().sort_values(["g", "cluster_id"])
    assert fitted.small
    assert (got.rounds.to_numpy() == expected.rounds.to_numpy()).all()
    assert np.allclose(got[["center_x", "center_y"]].to_numpy(), expected[["center_x", "center_y"]].to_numpy(), rtol=1e-12)
