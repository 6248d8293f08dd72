"""Compaction of the tables that incremental jobs keep.

Each table is folded so that every current row is stored once; the folders that
this replaces are removed if this process wrote them, and otherwise left for
their owner to remove.  They go only when the folded table is complete, so a stop
at any point loses and doubles no row.  No job may write to a table meanwhile,
and DataFrames read from it before must be read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ..sources.sinks import committed_folders, discard
from . import change_log
from .jobs import compact_daily_volume, compact_net_positions, compact_scorecard_sums
from .merges import compact_current_trades, compact_holdings, live_holdings, live_trades


class Kind(NamedTuple):
    """How a kind of table is stored, which of its folders readers use, and how it is folded."""
    patterns: list[str]
    live: Callable[[SparkSession, str], list[str]]
    fold: Callable[[SparkSession, str], None]


def _logged(fold: Callable[[SparkSession, str], None]) -> Kind:
    return Kind(["kind=*/last=*/attempt=*"], lambda spark, table: list(change_log.live_folders(spark, table).values()), fold)


def _newest_run(spark: SparkSession, table: str) -> list[str]:
    return committed_folders(spark, os.path.join(table, "run=*"))[-1:]


HOLDINGS = Kind(["base/attempt=*", "deltas/attempt=*"], live_holdings, compact_holdings)
DAILY_VOLUME, NET_POSITIONS, SCORECARD_SUMS = map(_logged, (compact_daily_volume, compact_net_positions, compact_scorecard_sums))
CURRENT_TRADES = Kind(["version=*", "after=*/attempt=*"], live_trades, compact_current_trades)
#: Full copies, of which the newest counts; there is nothing to fold.
SCORECARDS = Kind(["run=*"], _newest_run, lambda spark, table: None)


def _rows(spark: SparkSession, kind: Kind, table_dir: str) -> int:
    folders = [f for p in kind.patterns for f in committed_folders(spark, os.path.join(table_dir, p))]
    return sum(spark.read.schema("ticker string").parquet(f).count() for f in folders)


def compact_table(spark: SparkSession, kind: Kind, table_dir: str) -> tuple[int, int]:
    """Fold one table and remove what that replaces; returns the rows stored before and after."""
    before = _rows(spark, kind, table_dir)
    kind.fold(spark, table_dir)
    live = set(kind.live(spark, table_dir))
    stored = [f for p in kind.patterns for f in committed_folders(spark, os.path.join(table_dir, p))]
    discard(spark, [f for f in stored if f not in live])
    return before, _rows(spark, kind, table_dir)


def compact_tables(spark: SparkSession, tables: dict[str, tuple[Kind, str]]) -> DataFrame:
    """Compact named tables, each of a kind and in a folder: rows stored before and after."""
    return spark.createDataFrame([(name, *compact_table(spark, *table)) for name, table in tables.items()],
                                 "table_name string, rows_before long, rows_after long")
