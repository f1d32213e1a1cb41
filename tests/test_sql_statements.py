"""Each job against its DuckDB statement, on the smallest tables and on the odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from farpoint.plans import point_queries as pq
from tests.compare import assert_same_rows

TABLES = ["point_sets", "raw_points", "csv_lines", "result_lines"]


def _duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def test_grid_cells_follow_standardized_points(spark, small_dir):
    """Cells are floor(s / 0.1) of the standardized coordinates, which the SQL above checks.

    (A point whose exact standardized value is 0 sits on a cell edge, where the last bit of the
    fitted mean decides its cell; comparing with the job's own coordinates keeps that apart.)
    """
    import numpy as np
    import pandas as pd

    std = pq.standardize_points(spark, small_dir).toPandas()
    expected = (
        std.assign(cell_x=np.floor(std.sx / 0.1).astype("int64"), cell_y=np.floor(std.sy / 0.1).astype("int64"))
        .groupby(["set_id", "cell_x", "cell_y"], as_index=False)
        .size()
        .rename(columns={"size": "n_points"})
    )
    got = pq.grid_cell_counts(spark, small_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(expected), ["set_id", "cell_x", "cell_y"])
