"""Shared work folder for materialized tables, models and job progress.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir``, so they survive the loss of any executor and can
be read by every node. Nothing is written to machine-local folders.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Summaries with at most so many values are sent to every task, larger ones are joined by a shuffle.
SENT_VALUES = 16_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all nodes")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job's durable state (tables, progress, models)."""
    return "/".join([checkpoint_root(spark), "tickwise", job, *parts])


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return job_dir(spark, job, "run-" + uuid.uuid4().hex[:12])


def stored_summary(df: DataFrame, job: str, width: int | None = None) -> DataFrame:
    """Write a table with few rows per symbol, to be joined to the many rows it sums up.

    Spark cannot know beforehand that a summary is small, and would shuffle the many
    rows to join it. ``width`` is the number of values in a row, if not that of its columns.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return F.broadcast(table) if table.count() * (width or len(df.columns)) <= SENT_VALUES else table


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    if is_local_path(path):
        return os.path.exists(local_path(path))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath))


VERSION_PREFIX = "v"


def version_path(root: str, version: int) -> str:
    return f"{root}/{VERSION_PREFIX}{version:09d}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest version under ``root`` (before ``below``) whose write completed (has ``_SUCCESS``).

    Versioned snapshots make each step atomic: an interrupted write leaves an
    incomplete version that readers ignore, and redoing the step rewrites it.
    """
    numbers = [int(name[1:]) for name in list_children(spark, root)
               if name.startswith(VERSION_PREFIX) and name[1:].isdigit()]
    for version in sorted(numbers, reverse=True):
        if (below is None or version < below) and path_exists(spark, version_path(root, version) + "/_SUCCESS"):
            return version
    return None
