"""Spark session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job assumes.  UTC matters for correctness: UTC days, months
# and hours are taken with date_trunc/to_date, which follow the session zone.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that matter for speed at scale.  Adaptive execution coalesces
# shuffle output to ~128 MB partitions, so a generous starting width
# (``spark.sql.shuffle.partitions``, a few times the cluster's cores) serves a
# test folder and a 100 TB history alike; scans cut files into 256 MB splits;
# a partition five times the median (and over 256 MB) counts as skewed and is
# split in joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "gridspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need for correct results to a given session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged writes and stream progress.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting (a laptop or a test) gets a fresh folder of its own; a cluster
    session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not re.fullmatch(r"local(\[.*\])?", master):  # local-cluster has executors of its own
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="gridspark-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared work folder for one run of one job."""
    import uuid

    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_spark_checkpointing(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) + "/rdd")


def side_by_side(spark: SparkSession, steps: Iterable[Callable]) -> list:
    """Run steps whose Spark jobs don't depend on each other at the same time; returns their results in order.

    All steps end before an error of one is raised.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
