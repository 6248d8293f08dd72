"""Approximate statistics: distinct traders, quantiles and heavy traders.

Distinct counts and quantiles use sketches (HyperLogLog++ and Greenwald-Khanna)
that keep one small summary per group and merge map-side, so cost does not
grow with group size and a hot group is never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ledger import BUY, SELL, month_start


def distinct_traders(trades: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct members per ticker and month (relative std. error ``rsd``)."""
    return (trades.groupBy("ticker", month_start("txn_date").alias("txn_month"))
            .agg(F.approx_count_distinct("member_id", rsd).cast("double").alias("traders_estimate")))


def monthly_trader_sketches(trades: DataFrame, log_size: int = 12) -> DataFrame:
    """(ticker, month, traders): a sketch of the distinct members of each ticker and month, of about ``2 ** log_size`` bytes."""
    return (trades.groupBy("ticker", month_start("txn_date").alias("month"))
            .agg(F.hll_sketch_agg("member_id", log_size).alias("traders")))


def traders_in_period(sketches: DataFrame) -> DataFrame:
    """Estimated distinct members of each ticker in every period between two of its months, from monthly sketches alone.

    The number of periods is bounded by the calendar.
    """
    first = sketches.select("ticker", F.col("month").alias("from_month"))
    last = sketches.select("ticker", F.col("month").alias("to_month"))
    periods = first.join(last, "ticker").where("from_month <= to_month")
    inside = F.col("month").between(F.col("from_month"), F.col("to_month"))
    return (periods.join(sketches, "ticker").where(inside).groupBy("ticker", "from_month", "to_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("traders")).cast("double").alias("traders_estimate")))


def trade_size_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of quantity per ticker and exact side.

    Rank error is at most n / ``accuracy``.
    """
    rows = trades.where(F.col("txn_type").isin(BUY, SELL) & F.col("quantity").isNotNull())
    qs = F.percentile_approx(F.col("quantity").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("ticker", "txn_type")
            .agg(F.count("*").alias("n_values"), qs.alias("q"))
            .select("ticker", "txn_type", "n_values",
                    F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def heavy_traders(trades: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Members holding at least ``min_share`` percent of a ticker's trade rows.

    The share is computed exactly, which is within any allowed estimate
    error: per (ticker, member) row counts combine map-side, so the shuffle
    carries one partial count per member and ticker per task; the ticker
    totals are re-added from those counts (one scan) and join back as a
    tiny table.
    """
    per_member = trades.groupBy("ticker", "member_id").agg(F.count("*").alias("rows"))
    totals = per_member.groupBy("ticker").agg(F.sum("rows").alias("ticker_rows"))
    return (per_member.join(totals, "ticker")
            .withColumn("share_estimate", 100.0 * F.col("rows") / F.col("ticker_rows"))
            .where(F.col("share_estimate") >= min_share)
            .select("ticker", "member_id", "share_estimate"))
