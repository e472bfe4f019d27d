"""Spark session settings and the shared work folder.

Jobs that write intermediate or final tables (snapshots, exports, partitioned copies,
model folders) write under one shared work folder. On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir``; it must be on shared storage so that a lost
executor's output can be recomputed and re-read. Without that setting a local session gets a
folder of its own; on a cluster its executors could not share one, so the jobs refuse to start.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "rxspark.work.dir"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "rxspark", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at runtime and splits skewed join
    partitions; the session zone is UTC so that timestamps mean the same on every node.
    The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Where it is unset, a local session gets a fresh one and others fail."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="rxspark-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write; defaults to a folder beside the checkpoints."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if not path:
        path = os.path.join(checkpoint_root(spark), "rxspark-work")
        spark.conf.set(WORK_DIR_CONF, path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of one job under the work root."""
    return os.path.join(work_root(spark), job, uuid.uuid4().hex[:12])
