"""Reports on the Euclidean results against the straightforward versions in ``tests/brute.py``."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from farpoint.plans import point_queries as pq
from tests import brute

CLUSTER = ["set_id", "cluster_id"]


@pytest.fixture(scope="module")
def latest(spark, small_dir):
    return pq.current_points(spark, small_dir).toPandas()


@pytest.fixture(scope="module")
def flagged(latest):
    found = brute.detect_euclidean(brute.prepare(latest))
    found["day"] = found.observed_at.dt.tz_localize(None).dt.normalize()
    found["source"] = found.source.str.strip().str.lower()
    return found


def rows(query, spark, folder, *keys):
    return query(spark, folder).toPandas().set_index(list(keys)).sort_index()


def test_distance_statistics(spark, small_dir, flagged):
    got = rows(pq.cluster_distance_stats, spark, small_dir, *CLUSTER)
    d = flagged.groupby(CLUSTER).distance
    expected = pd.DataFrame({"n_points": d.size(), "mean_distance": d.mean(), "stddev_distance": d.std(ddof=0), "min_distance": d.min(), "max_distance": d.max()})
    assert got.index.equals(expected.index) and np.allclose(got, expected[got.columns], atol=1e-9)


def test_boundaries_in_both_units(spark, small_dir, flagged):
    got = rows(pq.cluster_boundaries, spark, small_dir, *CLUSTER)
    filled = got[got.n_points > 0]
    groups = flagged.groupby(CLUSTER)
    assert np.allclose(filled.threshold, groups.threshold.first().reindex(filled.index), atol=1e-9)
    assert (filled.n_points == groups.size().reindex(filled.index)).all()
    scale = flagged.groupby("set_id")[["x", "y"]].agg(["mean", "std"]).reindex(got.index.get_level_values(0))
    for c in ("x", "y"):
        expected = got[f"center_{c}"] * scale[(c, "std")].fillna(0).to_numpy() + scale[(c, "mean")].to_numpy()
        assert np.allclose(got[f"center_{c}_orig"], expected, rtol=1e-9, atol=1e-9)


def test_covariances(spark, small_dir, flagged):
    got = rows(pq.cluster_covariance, spark, small_dir, *CLUSTER)
    for key, p in flagged.groupby(CLUSTER):
        s = np.cov(p.sx, p.sy) if len(p) > 1 else np.zeros((2, 2))
        expected = [len(p), s[0, 0], s[1, 1], s[0, 1], s[0, 0] * s[1, 1] - s[0, 1] ** 2]
        assert np.allclose(got.loc[key, ["n_points", "var_x", "var_y", "cov_xy", "det"]].astype(float), expected, atol=1e-9)


def test_distance_quantiles(spark, small_dir, flagged):
    got = rows(pq.distance_quantiles, spark, small_dir, *CLUSTER)
    for key, p in flagged.groupby(CLUSTER):
        expected = np.quantile(p.distance, [0.5, 0.9, 0.99], method="inverted_cdf")
        assert np.allclose(got.loc[key, ["p50", "p90", "p99"]].astype(float), expected, atol=1e-9)


def test_outliers_by_day_and_source(spark, small_dir, flagged):
    by_day = pq.outliers_by_day(spark, small_dir).toPandas()
    by_day["day"] = pd.to_datetime(by_day.day)
    expected = flagged.groupby(["set_id", "day"], dropna=False).is_outlier.agg(["size", "sum"]).reset_index()
    both = by_day.merge(expected, on=["set_id", "day"])
    assert len(both) == len(by_day) == len(expected)
    assert (both.n_points == both["size"]).all() and (both.n_outliers == both["sum"]).all()
    by_source = pq.source_outlier_rates(spark, small_dir).toPandas()
    expected = flagged.groupby("source", dropna=False).agg(n_sets=("set_id", "nunique"), size=("is_outlier", "size"), sum=("is_outlier", "sum")).reset_index()
    both = by_source.merge(expected, on="source")
    assert len(both) == len(by_source) == len(expected)
    assert (both.n_sets_x == both.n_sets_y).all() and (both.n_outliers == both["sum"]).all()


def test_dropping_incomplete_points(spark, small_dir, latest, flagged):
    complete = latest[brute.usable(latest.x) & brute.usable(latest.y)]
    expected = brute.detect_euclidean(brute.prepare(complete)).set_index("point_id").sort_index()
    got = rows(pq.detect_euclidean_drop_incomplete, spark, small_dir, "point_id")
    assert got.index.equals(expected.index) and (got.is_outlier == expected.is_outlier).all()
    filled = flagged[~flagged.was_imputed].set_index("point_id")
    dropped = expected.is_outlier.reindex(filled.index)
    effect = rows(pq.imputation_effect, spark, small_dir, "set_id")
    assert (effect.n_flag_gained == (filled.is_outlier & ~dropped).groupby(filled.set_id).sum().reindex(effect.index)).all()
    assert (effect.n_flag_lost == (~filled.is_outlier & dropped).groupby(filled.set_id).sum().reindex(effect.index)).all()
    assert (effect.n_imputed == flagged.groupby("set_id").was_imputed.sum().reindex(effect.index)).all()


def test_scaled_results_and_set_report(spark, small_dir, latest, flagged):
    got = rows(pq.scaled_results, spark, small_dir, "point_id")
    expected = flagged.set_index("point_id").sort_index()
    assert got.index.equals(expected.index)
    assert np.allclose(got[["sx", "sy"]], expected[["sx", "sy"]], atol=1e-9) and (got.is_outlier == expected.is_outlier).all()
    report = rows(pq.set_outlier_report, spark, small_dir, "set_id")
    assert (report.n_points == latest.groupby("set_id").size().reindex(report.index, fill_value=0)).all()
    assert (report.n_euclidean == flagged.groupby("set_id").is_outlier.sum().reindex(report.index, fill_value=0)).all()


def test_random_and_sampled_fits_flag_every_point(spark, small_dir, flagged):
    for query in (pq.kmeans_random_init_detect, pq.sample_fit_detect):
        got = query(spark, small_dir).toPandas()
        assert set(got.point_id) == set(flagged.point_id) and len(got) == len(flagged)
        assert (got[got.is_outlier].distance > got[got.is_outlier].threshold).all()
