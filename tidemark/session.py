"""Session helpers: time zone, checkpoint folder and a local builder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    Calendar days, epoch conversions and printed timestamps are defined in
    UTC, so the session time zone is set to UTC. Adaptive execution stays on
    so skewed shuffles are split and small joins become broadcasts only when
    their measured size is under the configured threshold.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that ``spark.checkpoint.dir`` names, registered with the session.

    Executors on other machines must be able to read it, so a cluster session
    without the setting is refused. A local session, whose executors share the
    driver's disk, gets a fresh temporary folder instead.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests (web UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    return prepare(spark)
