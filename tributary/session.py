"""Session helpers: where shared working data lives."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints and intermediate tables go below it, because it is the one folder
    every executor and a restarted driver can reach. Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; tributary needs a shared folder")
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tributary/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str):
    """Give a setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def quick_listing(spark: SparkSession):
    """Look through folders in twice as many tasks as there are cores.

    Spark else starts a task for each folder and each named file, several times a batch; with some
    hundred landing days that takes far longer than reading the files.
    """
    tasks = 2 * spark.sparkContext.defaultParallelism
    return session_setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", str(tasks))
