"""Table access and work folders.

Input tables are Parquet files or folders named ``<name>.parquet`` inside a table folder.
Intermediate results that must survive executor loss are written below the cluster's shared
checkpoint folder, which is read from the session (``spark.checkpoint.dir`` or the folder set
with ``SparkContext.setCheckpointDir``).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder of the cluster, as configured on the session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared folder to name; a fresh local one is shared
        # by every task of that session.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        root = sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "no checkpoint folder: set spark.checkpoint.dir (a folder every executor can reach) "
            "or call SparkContext.setCheckpointDir before running jobs that write state"
        )
    return root


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    This cuts lineage and pins nondeterministic results (model outputs, stream sinks) so that
    a lost executor re-reads the written files instead of recomputing from scratch.
    """
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def write_reports(work: str, **tables: DataFrame) -> None:
    """Write each table to the folder of its name below ``work``, which no earlier run has used."""
    for name, table in tables.items():
        table.write.parquet(f"{work}/{name}")


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder, or None before a write there has ended."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def latest_snapshot(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    """Rows and number of the newest snapshot in the folder ``table``; ``(None, -1)`` before the first."""
    snapshots = existing_table(spark, table)
    if snapshots is None:
        return None, -1
    newest = snapshots.agg(F.max("snapshot")).first()[0]
    if newest is None:  # only an empty snapshot so far
        return None, -1
    return snapshots.where(F.col("snapshot") == newest).drop("snapshot"), newest


def add_snapshot(df: DataFrame, table: str, number: int) -> DataFrame:
    """Write ``df`` as snapshot ``number`` next to the older ones in the folder ``table`` and read it back."""
    path = f"{table}/snapshot={number}"
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_ready(df: DataFrame, rows_per_task: int = 50_000) -> DataFrame:
    """Cache a training table for the many passes of an iterative learner.

    Small neighbouring partitions are joined, without a shuffle, up to about ``rows_per_task`` rows, because
    each pass costs at least its number of tasks. If a partition has more rows than that, as when a file can't
    be split, all rows are dealt out anew. Rows are counted before anything is cached, so that no task has to
    read a large partition back from the cache. This only sets the size of tasks; learners take their own
    parameters. Callers release the table after use. An empty table is an error, as nothing can be learnt from it.
    """
    sizes = [part["count"] for part in df.groupBy(F.spark_partition_id()).count().collect()]
    if not sizes:
        raise ValueError("no usable rows to learn from")
    tasks = -(-sum(sizes) // rows_per_task)
    if max(sizes) > rows_per_task:
        table = df.repartition(tasks).persist()
        table.count()
        return table
    source = df.persist()
    source.count()
    table = source.coalesce(tasks).persist()
    table.count()
    source.unpersist()
    return table
