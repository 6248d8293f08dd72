"""Tables kept as the changes that each batch of arrivals made.

A batch appends its own rows to a folder of its own, and readers combine the
rows of all batches.  A folder counts once Spark has marked its write as
complete, and of several attempts at one batch the newest counts, so a batch
that is stopped or repeated neither loses nor doubles a row.  ``compact`` folds
all batches so far into one base, which readers then use in their place.
Nothing is deleted here; folders that a base replaces may be removed at any time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import committed_folders, new_run_id, note_written


def _write(rows: DataFrame, table_dir: str, kind: str, last: int, partition_by: str | None) -> str:
    folder = os.path.join(table_dir, f"kind={kind}", f"last={last}", f"attempt={new_run_id()}")
    writer = rows.write
    if partition_by:
        writer = rows.repartition(partition_by).write.partitionBy(partition_by)
    writer.option("compression", "zstd").parquet(note_written(rows.sparkSession, folder))
    return folder


def append(rows: DataFrame, batch_id: int, table_dir: str, partition_by: str | None = None,
           sort_by: list[str] | None = None) -> str:
    """Store the rows of one batch; repeating the batch replaces them.  Returns their folder.

    Each task sorts its own rows by ``sort_by``, so that readers that filter on its
    first column skip most of a file; the rows aren't moved again for it.
    """
    if sort_by:
        rows = rows.sortWithinPartitions(*sort_by)
    return _write(rows, table_dir, "batch", batch_id, partition_by)


def _newest(spark: SparkSession, table_dir: str, kind: str) -> dict[int, str]:
    """The newest complete attempt at each batch or base."""
    found = {}
    for folder in committed_folders(spark, os.path.join(table_dir, f"kind={kind}", "last=*", "attempt=*")):
        found[int(re.search(r"/last=(\d+)/", folder)[1])] = folder  # attempts sort by time
    return found


def live_folders(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, str]:
    """The folders that make up the table, by the last batch each holds; only batches under ``before`` if given."""
    bases, batches = (_newest(spark, table_dir, kind) for kind in ("base", "batch"))
    base = max(bases, default=-1)
    later = {i: f for i, f in batches.items() if i > base and (before is None or i < before)}
    return ({base: bases[base]} if bases else {}) | later


def read(spark: SparkSession, table_dir: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of all batches, to be combined by the caller."""
    folders = live_folders(spark, table_dir, before)
    if not folders:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).option("basePath", table_dir).parquet(*folders.values()).select(*schema.names)


def compact(spark: SparkSession, table_dir: str, schema: T.StructType, fold: Callable[[DataFrame], DataFrame],
            partition_by: str | None = None) -> None:
    """Fold all batches into one base; without a batch since the last base, nothing is done.

    ``fold`` combines rows as readers would and keeps the columns.
    """
    folders = live_folders(spark, table_dir)
    bases = _newest(spark, table_dir, "base")
    last = max(folders, default=-1)
    if last > max(bases, default=-1):
        rows = fold(read(spark, table_dir, schema)).select(*schema.names)
        _write(rows, table_dir, "base", last, partition_by)
