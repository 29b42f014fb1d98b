"""Spark session settings the jobs rely on, and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for: UTC timestamps, adaptive execution
# (runtime coalescing, skew-join splitting and size-checked broadcast
# conversion), and partition sizes that keep every task's input and shuffle
# block well inside executor memory. ``configure`` applies them on request.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def cluster_shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024**2) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions at run time, so it is safe to
    start from about one partition per ``target_bytes`` of input.
    """
    return max(1, -(-input_bytes // target_bytes))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and result tables below it so that lost executors
    never lose finished work. The setting must name storage every executor can
    reach (HDFS, object storage or a shared mount); the library never falls back
    to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running riskmon jobs"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's written tables, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/riskmon/{kind}/{uuid.uuid4().hex}"


def checkpointed(df):
    """Materialise a small result once in the shared checkpoint folder, cutting its lineage.

    Used for aggregates (fitted profiles, bin counts, per-month reports) that
    several later steps read; never for loan-level tables, which are written as
    Parquet instead.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df, path: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet at ``path`` (a folder this run created) and read it back."""
    if partition_by:
        # Rows of one partition come together first, or each task would write a file for every partition.
        by_value = df.hint("rebalance", *[F.col(c) for c in partition_by])
        by_value.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Lookup tables up to this many rows are broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df, max_rows: int = MAX_BROADCAST_ROWS):
    """Broadcast a lookup table after checking its row count; larger tables join normally.

    Meant for checkpointed or written tables (cheap to count), whose size Spark
    cannot estimate before running them. Above the limit the join is planned by
    Spark, with adaptive skew-join splitting on.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
