"""Plan checks: built-in expressions only, no per-cluster windows, pruned scans."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from farpoint.plans import detect, log_queries
from farpoint.plans import point_queries as pq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plans_have_no_python_and_no_cluster_window(spark, small_dir):
    for job in (pq.detect_euclidean, pq.detect_mahalanobis, pq.detect_radius):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "windowspecdefinition(set_id" not in plan.replace(" ", "")
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(pq.column_means(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # observed_at and source stay: they break ties between versions; batch_id is never needed
    assert "batch_id" not in scan


def test_neighbour_join_is_an_equi_join(spark, small_dir):
    plan = _plan(pq.radius_neighbor_counts(spark, small_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan or "BroadcastHashJoin" in plan


def test_scoring_code_is_short_enough_for_the_jvm_to_compile(spark):
    """The JVM interprets methods of more than 8,000 bytes, which takes several times as long."""
    points = spark.range(60).selectExpr("1L AS set_id", "id AS point_id", "cast(id % 7 AS double) AS x", "cast(id % 11 AS double) AS y")
    flagged = detect.both_flags(detect.cluster(detect.prepare(points)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        code = spark._jvm.PythonSQLUtils.explainString(flagged.groupBy("set_id").agg(F.count_if("m_outlier"), F.count_if("is_outlier"))._jdf.queryExecution(), "codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_load_report_gathers_no_lists(spark, small_dir):
    plan = _plan(log_queries.batch_load_report(spark, small_dir))
    assert "collect_list" not in plan and plan.count("hashpartitioning(point_id") == 1
