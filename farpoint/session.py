"""Session helpers: a local session for tests and tools, and the folder used to cut lineage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "farpoint") -> SparkSession:
    """A single-machine session with the settings every job here expects.

    Times are UTC, adaptive execution is on (partition coalescing and skew-join splitting), and
    the web UI is off. Cluster deployments build their own session; the library only relies on
    ``spark.sql.session.timeZone`` being honoured for display, never for its own day or hour math.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def lineage_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Only a
    local-mode session without one gets a fresh folder on this machine, since there every task
    runs on the same host; a cluster session without a shared folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farpoint-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach; "
        "iterative jobs cut their lineage there"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the lineage folder for one job's written output."""
    base = lineage_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


