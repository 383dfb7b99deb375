"""Session helpers: shared work folders and a local session for the command line."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session with no such setting gets a fresh folder of its
    own, which is then registered as the checkpoint folder. A cluster session
    without the setting is an error: a machine-local folder is not visible to
    executors and does not survive losing one.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a shared folder for sinks and checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's sinks and checkpoints, under the shared root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def local_session(app_name: str = "skytally", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
