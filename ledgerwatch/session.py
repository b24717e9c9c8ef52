"""Session helpers: a local session for development and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ledgerwatch") -> SparkSession:
    """A local session with adaptive execution on, UTC time and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.driver.memory", "8g")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    Written tables of the jobs go below it, so every executor can read them back.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    # The context appends a per-application folder to the configured one; job outputs sit beside it.
    return d.rstrip("/").rsplit("/", 1)[0] if "/" in d.rstrip("/") else d.rstrip("/")


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for one job's written tables below the shared folder; ``fresh`` adds a unique run suffix."""
    base = f"{shared_dir(spark)}/ledgerwatch/{name}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
