"""Where jobs keep materialised intermediates and their own outputs.

Lineage is cut by writing tables into the shared folder the cluster names in
``spark.checkpoint.dir``; a lost executor then costs a re-read of a written table
instead of a rescan of the source. When the session names no
such folder, a local session gets a fresh temporary one (as in tests); a cluster
session is refused, because an executor-local folder would not survive executor loss.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def shared_dir(spark: SparkSession) -> str:
    """Base folder for checkpoints and job outputs, read from the session."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="pairlink-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared base, unique to this call."""
    return f"{shared_dir(spark)}/pairlink/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Compute df once, write it as a Parquet table in the shared folder, read it back.

    Used for small, reused intermediates (training samples), so each later action
    reads the written table instead of recomputing from the source. Unlike an eager
    ``checkpoint()``, this computes df only once, and the copy survives executor loss.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the session's parallelism when the input has fewer partitions.

    Used before CPU-heavy expansions (scoring under many models or runs) on inputs
    that are a scan plus narrow steps: reading the partition count of a plan that
    already contains a shuffle would run that shuffle. A large table already has at
    least that many partitions and is left untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def together(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, those with equal keys in one partition, about ROWS_PER_TASK in each.

    Grouping by these keys, or by them and more, then needs no other shuffle, and a task
    holds no more groups in memory when the table grows. It suits keys that few rows share:
    merging rows before the shuffle would fill the memory of a task with a whole file split.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(parts, *keys)
