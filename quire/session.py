"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "quire",
                  shuffle_partitions: int | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes, and skew-join splitting handles hot keys.  On a cluster the
    shuffle partition count should be sized so one partition stays near
    128-256 MB of shuffle data; locally it defaults to twice the cores.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and landed tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder, which is then registered so later
    calls agree; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    conf = spark.sparkContext.getConf()
    value = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
    value = tempfile.mkdtemp(prefix="quire-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared folder, unique per call."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
