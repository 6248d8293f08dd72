"""Bursts of trading: runs of a member's trades with short pauses between them.

Each batch of arrivals is reduced to its own bursts, which are stored in a
change log; bursts that lie close enough become one when the table is read or
compacted.  A late trade may therefore lengthen a burst or join two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import TRADES_SCHEMA
from . import change_log
from .jobs import append_new_rows, start_batches

PAUSE = dt.timedelta(hours=1)

BURSTS = (T.StructType().add("member_id", "string").add("started_at", T.TimestampNTZType())
          .add("ended_at", T.TimestampNTZType()).add("trade_count", "long").add("tickers", T.ArrayType(T.StringType())))


def _combined(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("trade_count").alias("trade_count"),
        F.array_distinct(F.flatten(F.collect_set("tickers"))).alias("tickers")).select(*BURSTS.names)


def join_bursts(parts: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Bursts made of parts with less than ``pause`` between them.

    A member has few parts for each pause on the calendar, however many trades they hold.
    """
    in_order = Window.partitionBy("member_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") >= F.col("before") + F.lit(pause), F.lit(True))
    numbered = (parts.withColumn("before", before).withColumn("starts", starts.cast("long"))
                .withColumn("burst", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return _combined(numbered, ["member_id", "burst"])


def trade_bursts(trades: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each member's bursts of trades; trades without a time are left out.

    Time is cut into slots as long as the pause.  Trades in one slot always belong together,
    so they are added up before anything is sorted, and an active member is no large group.
    """
    t = F.col("txn_time")
    second = (F.datediff(t, F.lit(dt.date(1970, 1, 1))).cast("long") * 86_400
              + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t))
    slots = (trades.where(t.isNotNull())
             .groupBy("member_id", F.floor(second / F.lit(int(pause.total_seconds()))).alias("slot"))
             .agg(F.min(t).alias("started_at"), F.max(t).alias("ended_at"), F.count("*").alias("trade_count"),
                  F.collect_set("ticker").alias("tickers")))
    return join_bursts(slots.select(*BURSTS.names), pause)


def start_trading_bursts(trades: DataFrame, checkpoint_dir: str, table_dir: str, rows_dir: str,
                         pause: dt.timedelta = PAUSE) -> StreamingQuery:
    """Keep the bursts of every member, of at least a second's ``pause`` in whole seconds.

    A row sent again counts once: ``rows_dir`` keeps the distinct trades to compare with.
    """
    if pause < dt.timedelta(seconds=1) or pause.microseconds:
        raise ValueError("pause must be whole seconds")
    spark = trades.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        new = append_new_rows(batch, batch_id, rows_dir)
        change_log.append(trade_bursts(spark.read.schema(TRADES_SCHEMA).parquet(new), pause), batch_id, table_dir)

    return start_batches(trades, checkpoint_dir, process)


def bursts_table(spark: SparkSession, table_dir: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """The bursts kept by ``start_trading_bursts`` with the same ``pause``."""
    return join_bursts(change_log.read(spark, table_dir, BURSTS), pause).select(
        "member_id", "started_at", "ended_at", "trade_count", F.size("tickers").cast("long").alias("ticker_count"))


def compact_bursts(spark: SparkSession, table_dir: str, pause: dt.timedelta = PAUSE) -> None:
    """Store each burst once."""
    change_log.compact(spark, table_dir, BURSTS, lambda parts: join_bursts(parts, pause))
