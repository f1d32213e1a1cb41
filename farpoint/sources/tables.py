"""Readers for the project's tables, stored as one Parquet dataset per table in a folder.

Each reader selects only the columns its callers use, so the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_POINT_COLUMNS = ["point_id", "set_id", "x", "y", "observed_at", "received_at", "batch_id", "source"]
CSV_LINE_COLUMNS = ["file_id", "set_id", "file_name", "uploaded_at", "line_no", "line"]
RESULT_LINE_COLUMNS = [
    "job_id",
    "run_id",
    "set_id",
    "method",
    "units",
    "written_at",
    "part_file",
    "line_no",
    "line",
]
POINT_SET_COLUMNS = [
    "set_id",
    "set_name",
    "owner",
    "x_label",
    "y_label",
    "x_unit",
    "y_unit",
    "created_at",
    "description",
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def raw_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingested point log: one row per delivered point version."""
    return table(spark, tables_dir, "raw_points").select(*RAW_POINT_COLUMNS)


def point_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of point sets."""
    return table(spark, tables_dir, "point_sets").select(*POINT_SET_COLUMNS)


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded point files, one row per text line."""
    return table(spark, tables_dir, "csv_lines").select(*CSV_LINE_COLUMNS)


def result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result folders written by earlier detection runs, one row per text line."""
    return table(spark, tables_dir, "result_lines").select(*RESULT_LINE_COLUMNS)


def table_path(tables_dir: str, name: str) -> str:
    """Where a table's Parquet data lives."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source(tables_dir: str, name: str) -> str:
    """A file-stream source path for a table: a glob matching its Parquet file or folder.

    The streaming file source wants a folder or a glob; a one-character class turns the table's
    own path into a glob that matches exactly that path.
    """
    return os.path.join(tables_dir, f"{name}.parque[t]")
