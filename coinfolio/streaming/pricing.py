"""Trades priced as they arrive, or as soon as their day's price does.

Trades and prices are two streams, and either may run ahead by any time.  A
join inside the stream would hold every trade in memory state for ever, as a
price may always be corrected.  Here both are kept as tables instead: new
trades meet all prices so far, and new prices meet the earlier trades of their
days, by which the trades are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.joins import bounded_broadcast
from ..operators.quality import TRADE_COLUMNS
from ..sources.tables import TRADES_SCHEMA
from . import change_log
from .jobs import start_batches

DAY_PRICES = T.StructType().add("ticker", "string").add("txn_date", "date").add("price", T.DecimalType(18, 2))
PRICED = T.StructType([*TRADES_SCHEMA.fields, DAY_PRICES["price"]])


def start_priced_trades(trades: DataFrame, prices: DataFrame, checkpoint_dir: str, table_dir: str,
                        trades_dir: str, prices_dir: str) -> StreamingQuery:
    """Append each pair of a trade and a price row of its ticker and day once both have arrived.

    Repeated rows give repeated pairs, and a corrected price a further one.
    ``trades_dir`` and ``prices_dir`` keep what has arrived so far.
    """
    spark = trades.sparkSession
    priced_day = F.struct("ticker", F.col("market_date").alias("txn_date"), F.col("price").cast("decimal(18,2)").alias("price"))
    trade = F.struct(*TRADE_COLUMNS)
    feed = (trades.select(F.lit(True).alias("is_trade"), trade.alias("trade"), F.lit(None).cast(DAY_PRICES).alias("day"))
            .union(prices.select(F.lit(False), F.lit(None).cast(TRADES_SCHEMA), priced_day)))

    def process(batch: DataFrame, batch_id: int) -> None:
        def read(folder: str, schema: T.StructType) -> DataFrame:
            return spark.read.schema(schema).parquet(folder)

        new_trades = read(change_log.append(batch.where("is_trade").select("trade.*"), batch_id, trades_dir,
                                            sort_by=["txn_date", "txn_id"]), TRADES_SCHEMA)
        new_prices = read(change_log.append(batch.where("not is_trade").select("day.*"), batch_id, prices_dir), DAY_PRICES)
        all_prices = change_log.read(spark, prices_dir, DAY_PRICES, before=batch_id + 1)
        # Days are few, and trades are stored by day, so that files of other days are skipped.
        days = [r[0] for r in new_prices.select("txn_date").distinct().collect()]
        earlier = change_log.read(spark, trades_dir, TRADES_SCHEMA, before=batch_id).where(F.col("txn_date").isin(days))
        pairs = [rows.join(bounded_broadcast(of_days), ["ticker", "txn_date"]).select(*PRICED.names)
                 for rows, of_days in ((new_trades, all_prices), (earlier, new_prices))]
        change_log.append(pairs[0].union(pairs[1]), batch_id, table_dir)

    return start_batches(feed, checkpoint_dir, process)


def priced_trades_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The priced trades appended by ``start_priced_trades``."""
    return change_log.read(spark, table_dir, PRICED)
