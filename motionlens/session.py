"""Session helpers: a local session for tests and tools, and the shared
workspace folder that jobs write models, tables and stream checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "motionlens") -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE on,
    ANSI on (Spark's default), Arrow transfer on and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle-partition count, Spark's default when unset."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor reaches.  Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="motionlens-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/motionlens/{name}-{uuid.uuid4().hex[:12]}"
