"""Spark session helpers and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tally job relies on: UTC wall-clock semantics for TIMESTAMP_NTZ
# input, adaptive execution for skewed joins and partition coalescing, and
# Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream deduplication keeps every seq it has seen; RocksDB holds that state on
    # local disk with checkpointed changelogs instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "tally",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with tally's defaults.

    ``master=None`` leaves the master to the launcher (spark-submit on a cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by the deployment (a folder every executor can
    reach). Only a local-mode session without the setting gets a fresh folder of
    its own under the system temp directory.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tally jobs")
    local_dir = tempfile.mkdtemp(prefix="tally-checkpoints-")
    sc.setCheckpointDir(local_dir)
    return local_dir


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "tally-jobs", job, uuid.uuid4().hex)
