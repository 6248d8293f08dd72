"""Idempotent, resumable merges of arriving trades into keyed tables.

Parquet has no in-place update, so both tables are kept as immutable slices
that Spark combines on read:

* holdings: each run appends per-(member, ticker) deltas of the arrival days it
  merges, and then a small manifest ``days/`` names the run for each of them.
  Readers use each day's newest recorded run, so a replay changes nothing, and
  rows of an interrupted write (never recorded) are ignored.  The newest day may
  have been loaded in part, so every run merges it again.  ``compact_holdings``
  folds all days into one base, which remembers the latest arrival and what came
  with it: later runs take only arrivals from that moment on, less those rows.
* current trades: numbered versions, each the full table, and beside each what
  was merged after it (``after=N``).  A merge writes only the arrivals, readers take
  the latest row per ``txn_id``, and ``compact_current_trades`` writes the next version.
Nothing is deleted or overwritten here; see ``compaction``.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast, fits
from ..functions.ledger import BUY, SELL, is_side
from ..functions.money import QTY
from ..operators.quality import TRADE_COLUMNS, latest_versions
from ..sources.sinks import committed_folders, cut_lineage, new_run_id, note_written
from ..sources.tables import TRADES_SCHEMA

HOLDING_KEYS = ["member_id", "ticker"]
# Totals below 1e22 units; narrower than decimal(38,8) so their difference
# keeps all 8 decimals.
QTY_TOTAL = "decimal(30,8)"
# Arrivals that one task of a merge adds up.
_ROWS_PER_TASK = 500_000
# Most repeated trade ids, of 8 bytes each, that are sent to every task.
_MOST_REPEATED = 5_000_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("arrival_day", T.DateType()),
    T.StructField("attempt", T.StringType()),
])


# --------------------------------------------------------------------------
# Holdings per member and ticker, merged day by day
# --------------------------------------------------------------------------

def day_deltas(trades: DataFrame, newest: dt.datetime | None = None) -> DataFrame:
    """Per ``arrival_day``, member and ticker: bought, sold, last trade time and last arrival.

    ``newest_bought`` and ``newest_sold`` are the parts that arrived exactly at ``newest``.
    """
    q, arrived = F.col("quantity").cast(QTY), F.col("recorded_at")
    at_newest = arrived == F.lit(newest)

    def total(rows: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(rows, q)), F.lit(0).cast(QTY)).cast(QTY_TOTAL).alias(name)

    return (trades.groupBy("arrival_day", *HOLDING_KEYS)
            .agg(total(is_side("txn_type", BUY), "bought_qty"), total(is_side("txn_type", SELL), "sold_qty"),
                 total(is_side("txn_type", BUY) & at_newest, "newest_bought"),
                 total(is_side("txn_type", SELL) & at_newest, "newest_sold"),
                 F.max("txn_time").alias("last_txn_time"), F.max(arrived).alias("last_recorded_at")))


def _days_dir(table_dir: str) -> str:
    return os.path.join(table_dir, "days")


def _run_of(folder: str) -> str:
    """The id of the run that wrote a folder; ids sort by time."""
    return folder.rpartition("=")[2]


def _recorded(spark: SparkSession, table_dir: str) -> dict[dt.date, tuple[str, str]]:
    """The first and the newest run that merged each day."""
    if not committed_folders(spark, _days_dir(table_dir)):
        return {}
    days = (spark.read.schema(MANIFEST_SCHEMA).parquet(_days_dir(table_dir)).groupBy("arrival_day")
            .agg(F.min("attempt"), F.max("attempt")))
    return {day: (first, newest) for day, first, newest in days.collect()}


def _base(spark: SparkSession, table_dir: str) -> str | None:
    return max(committed_folders(spark, os.path.join(table_dir, "base", "attempt=*")), default=None)


def processed_days(spark: SparkSession, table_dir: str) -> list[dt.date]:
    """Arrival days already merged into the holdings table (read from the manifest)."""
    return sorted(_recorded(spark, table_dir))


def upsert_holdings(spark: SparkSession, trades: DataFrame, table_dir: str,
                    replay: bool = False) -> list[dt.date]:
    """Merge the arrivals of every day that is new or the newest merged so far into the holdings table.

    ``trades`` holds all rows so far of each of its arrival days.  Their
    deltas are appended, and only then are the days recorded in the manifest.
    The newest recorded day is merged again, because only part of it may have
    arrived before.  With ``replay`` all days in ``trades`` are merged again, but
    for what a compaction has folded: of those days, only rows that arrived at or
    after the latest arrival folded are taken.  Returns the days merged in this run; a
    stopped run resumes at the first day not in the manifest.
    """
    recorded, base = _recorded(spark, table_dir), _base(spark, table_dir)
    day, arrived = F.to_date("recorded_at"), F.col("recorded_at")
    folded, mark = [], None
    if base:
        folded = sorted(d for d, (first, _) in recorded.items() if first < _run_of(base))
        mark = spark.read.parquet(base).agg(F.max("last_recorded_at")).first()[0]
        trades = trades.where(~day.isin(folded) | (arrived >= F.lit(mark)))
    if not replay:
        trades = trades.where(~day.isin(sorted(recorded)[:-1]))
    newest, again, rows = trades.agg(F.max(arrived), F.bool_or(arrived == F.lit(mark)), F.count("*")).first()
    # Arrivals hardly repeat a day, member and ticker, so they are moved once, as they are, and added up where they arrive.
    # Ranges of days and members are of similar size, also where one day has most of the rows.
    ranges = (trades.select(*HOLDING_KEYS, "txn_type", "quantity", "txn_time", "recorded_at", day.alias("arrival_day"))
              .repartitionByRange(rows // _ROWS_PER_TASK + 1, "arrival_day", "member_id"))
    deltas = day_deltas(ranges, newest)
    if again:  # the base holds some of these rows already
        held = spark.read.parquet(base).where((F.col("newest_bought") != 0) | (F.col("newest_sold") != 0))
        less = {name: (-F.col(f"newest_{name.partition('_')[0]}")) for name in ("bought_qty", "sold_qty")}
        deltas = deltas.unionByName(held.select(
            F.lit(mark.date()).alias("arrival_day"), *HOLDING_KEYS, *[c.cast(QTY_TOTAL).alias(n) for n, c in less.items()],
            less["bought_qty"].cast(QTY_TOTAL).alias("newest_bought"), less["sold_qty"].cast(QTY_TOTAL).alias("newest_sold"),
            F.lit(None).cast("timestamp_ntz").alias("last_txn_time"), "last_recorded_at"))
    attempt = new_run_id()
    folder = os.path.join(table_dir, "deltas", f"attempt={attempt}")
    deltas.write.option("compression", "zstd").parquet(note_written(spark, folder))
    days = sorted(r[0] for r in spark.read.parquet(folder).select("arrival_day").distinct().collect())
    if days:
        merged = spark.createDataFrame([(d, attempt) for d in days], MANIFEST_SCHEMA)
        merged.coalesce(1).write.mode("append").parquet(_days_dir(table_dir))
    return days


def live_holdings(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that make up the holdings table: the base, then runs recorded since."""
    base = _base(spark, table_dir)
    runs = {newest for _, newest in _recorded(spark, table_dir).values()}
    deltas = committed_folders(spark, os.path.join(table_dir, "deltas", "attempt=*"))
    return ([base] if base else []) + [f for f in deltas if _run_of(f) in runs and (not base or _run_of(f) > _run_of(base))]


def _stored_holdings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The base, and each later day's deltas once, from its newest recorded run."""
    base, *later = live_holdings(spark, table_dir)
    if base != _base(spark, table_dir):
        base, later = None, [base, *later]
    parts = [spark.read.parquet(base)] if base else []
    if later:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(_days_dir(table_dir))
        newest = manifest.groupBy("arrival_day").agg(F.max("attempt").alias("attempt"))
        deltas = spark.read.option("basePath", os.path.join(table_dir, "deltas")).parquet(*later)
        parts.append(deltas.join(bounded_broadcast(newest, basis=manifest), ["arrival_day", "attempt"], "left_semi")
                     .drop("arrival_day", "attempt"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def compact_holdings(spark: SparkSession, table_dir: str) -> None:
    """Store each holding once, in a new base; without a merge since the last one, nothing is done.

    Until the base is complete, readers use the days as they were.
    """
    live = live_holdings(spark, table_dir)
    if not live or live == [_base(spark, table_dir)]:
        return
    stored = _stored_holdings(spark, table_dir)
    latest = stored.agg(F.max("last_recorded_at")).first()[0]
    at_latest = F.col("last_recorded_at") == F.lit(latest)
    zero = F.lit(0).cast(QTY_TOTAL)
    folded = stored.groupBy(*HOLDING_KEYS).agg(
        *[F.sum(c).cast(QTY_TOTAL).alias(c) for c in ("bought_qty", "sold_qty")],
        *[F.sum(F.when(at_latest, F.col(c)).otherwise(zero)).cast(QTY_TOTAL).alias(c) for c in ("newest_bought", "newest_sold")],
        F.max("last_txn_time").alias("last_txn_time"), F.max("last_recorded_at").alias("last_recorded_at"))
    folded.write.option("compression", "zstd").parquet(note_written(spark, os.path.join(table_dir, "base", f"attempt={new_run_id()}")))


def holdings_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bought, sold, net and last trade time per member and ticker over all days."""
    return (_stored_holdings(spark, table_dir).groupBy(*HOLDING_KEYS)
            .agg(F.sum("bought_qty").cast(QTY_TOTAL).alias("b"),
                 F.sum("sold_qty").cast(QTY_TOTAL).alias("s"),
                 F.max("last_txn_time").alias("last_txn_time"))
            .select(*HOLDING_KEYS, F.col("b").cast("double").alias("bought_qty"),
                    F.col("s").cast("double").alias("sold_qty"),
                    (F.col("b") - F.col("s")).cast("double").alias("net_qty"),
                    "last_txn_time"))


# --------------------------------------------------------------------------
# Current trades keyed by trade id
# --------------------------------------------------------------------------

def table_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of the current-trades table, oldest first."""
    folders = committed_folders(spark, os.path.join(table_dir, "version=*"))
    return sorted(int(f.rpartition("=")[2]) for f in folders)


def _newest_version(spark: SparkSession, table_dir: str) -> int:
    return max(table_versions(spark, table_dir), default=0)


def live_trades(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that make up the current-trades table: the newest version, then what was merged since."""
    newest = _newest_version(spark, table_dir)
    return [folder for part in (f"version={newest}", f"after={newest}/attempt=*")
            for folder in committed_folders(spark, os.path.join(table_dir, part))]


def _latest_rows(rows: DataFrame) -> DataFrame:
    """The latest row of each trade id, moving only the ids and the rows of repeated ones.

    Few trades are amended or sent again.  If there are too many of them to be sent to every task, all rows are moved.
    """
    rows = rows.where(F.col("txn_id").isNotNull())
    repeated = cut_lineage(rows.sparkSession, rows.groupBy("txn_id").count().where("count > 1").select("txn_id"))
    if not fits(repeated, _MOST_REPEATED):
        return latest_versions(rows)
    once, again = (rows.join(F.broadcast(repeated), "txn_id", how) for how in ("left_anti", "left_semi"))
    return once.unionByName(latest_versions(again)).select(*TRADE_COLUMNS)


def current_trades(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The latest row of each trade id, or None before the first merge."""
    folders = live_trades(spark, table_dir)
    if not folders:
        return None
    rows = spark.read.schema(TRADES_SCHEMA).parquet(*folders)
    # A version has each id once; what was merged after it may repeat ids.
    return rows if len(folders) == 1 and re.search(r"/version=\d+$", folders[0]) else _latest_rows(rows)


def merge_latest(spark: SparkSession, arrivals: DataFrame, table_dir: str) -> None:
    """Merge arrivals into the current-trades table by writing them once, without moving them.

    The greatest ``recorded_at`` wins per ``txn_id``, so an older version
    arriving late never replaces a newer one, and merging the same input again
    yields the same rows.  Rows without a ``txn_id`` cannot be keyed and are
    left out.
    """
    folder = os.path.join(table_dir, f"after={_newest_version(spark, table_dir)}", f"attempt={new_run_id()}")
    (arrivals.where(F.col("txn_id").isNotNull()).select(*TRADE_COLUMNS)
     .write.option("compression", "zstd").parquet(note_written(spark, folder)))


def compact_current_trades(spark: SparkSession, table_dir: str) -> None:
    """Store each current trade once, in a new version; without a merge since the last one, nothing is done.

    Until the version is complete, readers use the one before and what was merged since.
    """
    version = _newest_version(spark, table_dir)
    if not committed_folders(spark, os.path.join(table_dir, f"after={version}", "attempt=*")):
        return
    current = current_trades(spark, table_dir)
    while True:
        # A folder left by an interrupted write is not a version; its number
        # is skipped rather than the folder removed.
        version += 1
        folder = os.path.join(table_dir, f"version={version}")
        try:
            current.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
        else:
            note_written(spark, folder)
            return
