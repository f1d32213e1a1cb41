"""Jobs that write results: what they write, and what they refuse to overwrite."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from farpoint.plans import log_queries as lq
from farpoint.plans import point_queries as pq


def test_csv_round_trip_loses_nothing(spark, small_dir, scratch):
    back = pq.results_csv_roundtrip(spark, small_dir, scratch)
    cols = ["set_id", "x", "y", "cluster_id", "is_outlier"]
    orig = pq.detect_euclidean(spark, small_dir).select(*cols)
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        pq.results_csv_roundtrip(spark, small_dir, scratch)


def test_cluster_folders_hold_exactly_their_rows(spark, small_dir, scratch):
    rows = pq.export_points_by_cluster(spark, small_dir, scratch)
    one = rows.select("set_id", "cluster_id").first()
    folder = os.path.join(scratch, "clusters", f"set_id={one.set_id}", f"cluster_id={one.cluster_id}")
    alone = spark.read.parquet(folder)
    expected = rows.filter((F.col("set_id") == one.set_id) & (F.col("cluster_id") == one.cluster_id))
    assert alone.count() == expected.count()
    assert alone.select("point_id").exceptAll(expected.select("point_id")).count() == 0


def test_orphans_are_written_to_quarantine(spark, small_dir, scratch):
    got = lq.orphan_points(spark, small_dir, scratch)
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == got.count()


def test_frozen_model_is_stored(spark, small_dir, scratch):
    pq.score_with_frozen_model(spark, small_dir, scratch)
    for part in ("prep", "centres", "thresholds"):
        assert spark.read.parquet(os.path.join(scratch, "model", part)).count() > 0


def test_frozen_model_drift_counts_changed_verdicts(spark, small_dir, scratch):
    drift = pq.frozen_model_drift(spark, small_dir, scratch).toPandas().set_index("set_id")
    frozen = pq.score_with_frozen_model(spark, small_dir, os.path.join(scratch, "again")).toPandas()
    refit = pq.detect_euclidean(spark, small_dir).toPandas()
    m = frozen.merge(refit[["point_id", "is_outlier"]], on="point_id", suffixes=("_f", "_r"))
    changed = (m.is_outlier_f != m.is_outlier_r).groupby(m.set_id).sum()
    assert (drift.n_changed == changed.reindex(drift.index)).all()
    assert (drift.n_points == m.groupby("set_id").size().reindex(drift.index)).all()
