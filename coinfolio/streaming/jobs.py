"""Incremental trade jobs on Structured Streaming.

Every job takes a streaming DataFrame of trades (see ``read_trade_feed``), a
checkpoint folder and a table folder, and returns the started query.  Each
batch stores what it adds in a change log (see ``change_log``) and the table is
the sum of all batches.  No row is late: whatever its trade day or arrival
time, it counts in the batch that brings it.  No state is held between batches,
and a restart from the checkpoint neither skips nor double-counts a row.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.joins import bounded_broadcast
from ..functions.ledger import BUY, SELL, signed_qty
from ..functions.money import QTY
from ..operators.market import snapshot_one_price
from ..operators.quality import TRADE_COLUMNS
from ..operators.strategies import (
    END_DAY,
    SCORECARD_METRICS,
    ledger_side_rows,
    pivot_sides,
    regroup_side_sums,
    scorecard_metrics,
)
from ..sources.sinks import write_table
from ..sources.tables import TRADES_SCHEMA
from . import change_log

POSITION_KEYS = ["member_id", "ticker"]
VOLUME_KEYS = ["ticker", "txn_date", "txn_type"]
# Most stored trades that are sent to every task.
_BROADCAST_TRADES = 200_000

POSITIONS = (T.StructType().add("member_id", "string").add("ticker", "string").add("net_qty", T.DecimalType(38, 8))
             .add("trade_count", "long").add("last_recorded_at", T.TimestampNTZType()))
VOLUMES = (T.StructType().add("ticker", "string").add("txn_type", "string").add("trade_count", "long")
           .add("total_qty", T.DecimalType(38, 8)).add("txn_date", "date"))
SIDE_ROWS = (T.StructType().add("member_id", "string").add("ticker", "string").add("side", "string").add("rows", "long")
             .add("qty", T.DecimalType(38, 8)).add("value", T.DecimalType(38, 10)).add("fee", T.DecimalType(38, 14))
             .add("once", T.DecimalType(38, 8)))


def _as_stored(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def start_batches(feed: DataFrame, checkpoint_dir: str, process) -> StreamingQuery:
    """Hand each batch of a stream and its number to ``process``."""
    return feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process).start()


# --------------------------------------------------------------------------
# Net positions
# --------------------------------------------------------------------------

def _add_positions(stored: DataFrame) -> DataFrame:
    return _as_stored(stored.groupBy(*POSITION_KEYS).agg(
        F.sum("net_qty").alias("net_qty"), F.sum("trade_count").alias("trade_count"),
        F.max("last_recorded_at").alias("last_recorded_at")), POSITIONS)


def start_net_positions(trades: DataFrame, checkpoint_dir: str, table_dir: str) -> StreamingQuery:
    """Keep net quantity, row count and last arrival per member and ticker."""
    def process(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*POSITION_KEYS).agg(
            F.sum(signed_qty()).alias("net_qty"), F.count("*").alias("trade_count"),
            F.max("recorded_at").alias("last_recorded_at"))
        change_log.append(_as_stored(sums, POSITIONS), batch_id, table_dir)

    return start_batches(trades, checkpoint_dir, process)


def net_positions_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current positions table kept by ``start_net_positions``."""
    return _add_positions(change_log.read(spark, table_dir, POSITIONS)).withColumn(
        "net_qty", F.col("net_qty").cast("double"))


def compact_net_positions(spark: SparkSession, table_dir: str) -> None:
    """Store each current position once."""
    change_log.compact(spark, table_dir, POSITIONS, _add_positions)


# --------------------------------------------------------------------------
# Daily volume per ticker and side, partitioned by trade day
# --------------------------------------------------------------------------

def _add_volumes(stored: DataFrame) -> DataFrame:
    return _as_stored(stored.groupBy(*VOLUME_KEYS).agg(
        F.sum("trade_count").alias("trade_count"), F.sum("total_qty").alias("total_qty")), VOLUMES)


def start_daily_ticker_volume(trades: DataFrame, checkpoint_dir: str, table_dir: str) -> StreamingQuery:
    """Trade count and quantity per ticker, trade day and exact side.

    A row adds to the day of its ``txn_date`` however late it arrives.  Each
    batch writes only to the partitions of the days it touches.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        sums = batch.where(F.col("txn_type").isin(BUY, SELL)).groupBy(*VOLUME_KEYS).agg(
            F.count("*").alias("trade_count"), F.sum(F.col("quantity").cast(QTY)).alias("total_qty"))
        change_log.append(_as_stored(sums, VOLUMES), batch_id, table_dir, "txn_date")

    return start_batches(trades, checkpoint_dir, process)


def daily_volume_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The day totals kept by ``start_daily_ticker_volume``."""
    return _add_volumes(change_log.read(spark, table_dir, VOLUMES)).select(
        *VOLUME_KEYS, "trade_count", F.col("total_qty").cast("double").alias("total_qty"))


def compact_daily_volume(spark: SparkSession, table_dir: str) -> None:
    """Store each day total once."""
    change_log.compact(spark, table_dir, VOLUMES, _add_volumes, "txn_date")


# --------------------------------------------------------------------------
# Resent-row removal
# --------------------------------------------------------------------------

def rows_not_in(rows: DataFrame, before: DataFrame) -> DataFrame:
    """The distinct trades that ``before`` lacks, nulls being equal.

    If ``before`` is small, it is sent to every task, and the trades are moved only once.
    """
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"before.{c}")) for c in TRADE_COLUMNS]
    return rows.dropDuplicates().alias("new").join(
        bounded_broadcast(before, _BROADCAST_TRADES).alias("before"), reduce(and_, same), "left_anti")


def append_new_rows(batch: DataFrame, batch_id: int, table_dir: str) -> str:
    """Store the distinct trades of a batch that no earlier batch brought; returns their folder.

    A resent row repeats every column, its arrival time included, so a batch is
    compared with the stored rows of the same time only.
    """
    rows, arrived = batch.select(*TRADE_COLUMNS), F.col("recorded_at")
    first, last = rows.agg(F.min(arrived), F.max(arrived)).first()
    before = change_log.read(batch.sparkSession, table_dir, TRADES_SCHEMA, before=batch_id).where(
        arrived.between(F.lit(first), F.lit(last)) | arrived.isNull())
    return change_log.append(rows_not_in(rows, before), batch_id, table_dir, sort_by=["recorded_at", "txn_id"])


def start_trade_dedup(trades: DataFrame, checkpoint_dir: str, table_dir: str) -> StreamingQuery:
    """Pass each distinct trade row on once, appending it to a clean table."""
    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, batch_id, table_dir)

    return start_batches(trades, checkpoint_dir, process)


def clean_trades_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The distinct trades kept by ``start_trade_dedup``."""
    return change_log.read(spark, table_dir, TRADES_SCHEMA).select(*TRADE_COLUMNS)


# --------------------------------------------------------------------------
# Scorecard refresh
# --------------------------------------------------------------------------

def _add_side_rows(stored: DataFrame) -> DataFrame:
    keys = [*POSITION_KEYS, "side"]
    return _as_stored(stored.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in SIDE_ROWS.names if c not in keys]), SIDE_ROWS)


def member_sums(stored: DataFrame) -> DataFrame:
    """All sums of each member and ticker in one row; dealt by member, so that members can be joined to them in place."""
    return pivot_sides(_add_side_rows(stored.repartition("member_id")), POSITION_KEYS)


def start_scorecard_refresh(trades: DataFrame, members: DataFrame, prices: DataFrame,
                            checkpoint_dir: str, table_dir: str, sums_dir: str,
                            end_day=END_DAY) -> StreamingQuery:
    """Republish the all-member scorecard after every batch of arrivals.

    A batch adds its exact sums per member, ticker and side to ``sums_dir``.
    The scorecard is computed from all sums so far and replaces the published
    one in ``table_dir``, so that it equals the batch scorecard over all trades
    arrived.
    """
    spark = trades.sparkSession
    people = members.select("member_id", "first_name", "region")

    def process(batch: DataFrame, batch_id: int) -> None:
        change_log.append(_as_stored(ledger_side_rows(batch, prices, POSITION_KEYS), SIDE_ROWS), batch_id, sums_dir)
        sums = member_sums(change_log.read(spark, sums_dir, SIDE_ROWS))
        named = sums.join(people.select("member_id", "first_name"), "member_id")
        cards = scorecard_metrics(regroup_side_sums(named, ["first_name", "ticker"]),
                                  snapshot_one_price(prices, end_day), ["first_name", "ticker"], prices)
        out = (cards.join(people.select("first_name", "region"), "first_name")
               .select("first_name", "region", "ticker", *SCORECARD_METRICS))
        write_table(out, table_dir)

    return start_batches(trades, checkpoint_dir, process)


def compact_scorecard_sums(spark: SparkSession, sums_dir: str) -> None:
    """Store the sums of each member, ticker and side once."""
    change_log.compact(spark, sums_dir, SIDE_ROWS, _add_side_rows)
