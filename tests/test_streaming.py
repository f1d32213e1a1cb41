"""Streaming jobs: several micro-batches, a restart in the middle, and a replayed micro-batch."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq_io
import pytest
from pyspark.sql import functions as F
from farpoint.operators import points as pts
from farpoint.plans import log_queries as lq
from tests.compare import assert_same_rows


def _land(raw: pd.DataFrame, folder: str, start: int, stop: int, n_files: int) -> None:
    """Writes slices start..stop-1 of the log (ordered by arrival) as separate files."""
    os.makedirs(folder, exist_ok=True)
    ordered = raw.sort_values(["received_at", "point_id"], kind="mergesort").reset_index(drop=True)
    for i, chunk in enumerate(np.array_split(np.arange(len(ordered)), n_files)):
        if start <= i < stop:
            table = pa.Table.from_pandas(ordered.iloc[chunk], preserve_index=False)
            pq_io.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def raw(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.001", "raw_points.parquet"))


def test_merged_table_is_right_after_every_batch(spark, scratch, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd" if os.path.isdir(os.path.join(data_root, "odd")) else "sf0.001", "raw_points.parquet"))
    schema = lq._merged_schema(raw)
    middle = raw.selectExpr("percentile_approx(batch_id, 0.5) m").first().m
    for part in (raw.filter(f"batch_id <= {middle}"), raw, raw.filter(f"batch_id = {middle}")):
        lq.merge_batches(spark, part, scratch)
    ids = [r.batch_id for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    for batch in (ids[0], ids[len(ids) // 3], middle, ids[-1]):
        want = pts.current_points(raw.filter(f"batch_id <= {batch}")).drop("n_rows")
        assert_same_rows(lq.points_after(spark, scratch, schema, batch).toPandas(), want.toPandas(), ["point_id"])


def _log(spark, rows):
    day = F.lit("2026-01-01T00:00:00Z").cast("timestamp")
    frame = spark.createDataFrame(rows, "point_id long, set_id long, x double, hour int").withColumn("at", day + F.expr("make_dt_interval(0, hour)"))
    return frame.select("point_id", "set_id", "x", F.col("x").alias("y"), "at", F.lit(1).cast("long").alias("batch_id"), F.lit("a").alias("source")).select(
        "point_id", "set_id", "x", "y", F.col("at").alias("observed_at"), F.col("at").alias("received_at"), "batch_id", "source"
    )
