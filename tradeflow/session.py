"""Session settings and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tradeflow", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time; the session time zone is UTC so timestamps print as they are stored.
    Extra ``conf`` entries override these defaults.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  There is no fallback: a machine-local folder would not be
    visible to other executors.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
