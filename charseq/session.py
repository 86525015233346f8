"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every charseq job expects: UTC timestamps, adaptive execution for runtime
# re-planning (partition coalescing, skew splitting, broadcast of build sides measured small
# at run time) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "charseq",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local-mode session without
    the setting gets a fresh folder of its own, so tests and single-machine runs work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running charseq jobs")
    root = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared work folder."""
    return f"{checkpoint_root(spark)}/charseq/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, and survives lost executors, but
    computes the rows only once (a checkpoint of an unpersisted plan computes them twice).

    With ``by``, a column of numbers, the rows of each number get a folder of their own, and a
    filter on the column reads no other.
    """
    path = fresh_path(df.sparkSession, name)
    if by is None:
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)
    # Large folders are written by several tasks, small ones share a task.
    df.hint("rebalance", F.col(by)).write.mode("errorifexists").partitionBy(by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # without rows, no file has the schema


@contextmanager
def held_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once however often the ``with`` block reads it.

    A sort reads its input twice, first to choose its ranges, so rows that are costly to compute
    should be held before it. They stay on the executors' disks until the block ends; what a lost
    executor held is computed again.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield held
    finally:
        held.unpersist()
