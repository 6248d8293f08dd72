"""Writing report tables and finding the shared work folder.

Reports that build a table add a new run next to the previous ones and
readers take the newest, so nothing at a caller's path is ever deleted.
Work that must survive a lost executor (stream state, staged inputs, lineage
cuts) lives in the cluster's shared checkpoint folder, read from the session
setting ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Without one, a session on a single machine gets a new temporary folder; on
    a cluster that would be out of the executors' reach, so this fails.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="coinfolio-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), f"coinfolio-{label}-{uuid.uuid4().hex[:12]}")


def new_run_id() -> str:
    """A unique id that sorts by creation time (nanoseconds, then a random tag)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Table folders written by this process; nothing else is ever removed.
_WRITTEN: set[str] = set()


def _located(spark: SparkSession, folder: str):
    """A folder's store and its full path."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store, store.makeQualified(path)


def note_written(spark: SparkSession, folder: str) -> str:
    """Remember that this process writes a new folder, so that ``discard`` may remove it."""
    _WRITTEN.add(_located(spark, folder)[1].toString())
    return folder


def discard(spark: SparkSession, folders: list[str]) -> list[str]:
    """Remove those of the folders that this process wrote; returns the others, which are left in place."""
    left = []
    for folder in folders:
        store, path = _located(spark, folder)
        if path.toString() in _WRITTEN:
            store.delete(path, True)
            _WRITTEN.discard(path.toString())
        else:
            left.append(folder)
    return left


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new run of the table at ``path``; returns the run folder.

    Each run lands in its own ``run=<id>`` folder and earlier runs are left in
    place (nothing is deleted); ``read_latest`` reads the newest run, so a new
    run replaces the previous one for every reader.
    """
    run = os.path.join(path, f"run={new_run_id()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(note_written(df.sparkSession, run))
    return run


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose write was completed, in name order.

    Spark puts a ``_SUCCESS`` marker into a folder when all its files are in
    place, so a folder left by a stopped write is not listed.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    store = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(found.getPath().getParent().toString() for found in store.globStatus(marker) or [])


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete run of a table written by ``write_table``.

    A partitioned table without rows has no files, so it can only be read with its ``schema``.
    """
    runs = committed_folders(spark, os.path.join(path, "run=*"))
    if not runs:
        raise FileNotFoundError(f"no committed run under {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(runs[-1])


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    A reliable checkpoint survives lost executors, unlike a cached or locally
    checkpointed result, and shortens the plan of later stages.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def session_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as a snapshot for the session and name it for ``spark.sql``.

    The rows are checkpointed to the shared folder first, so later readers see
    the table as it was built even if its inputs change, and a lost executor
    does not force a rebuild.  Replaces any view of the same name.
    """
    snapshot = cut_lineage(spark, df)
    snapshot.createOrReplaceTempView(name)
    return snapshot


def drop_session_table(spark: SparkSession, name: str) -> bool:
    """Forget a session table; true if it existed.  Safe to call repeatedly."""
    return spark.catalog.dropTempView(name)
