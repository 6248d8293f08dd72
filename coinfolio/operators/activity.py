"""Trade-activity operators: volumes, side pivots, buy/sell ratios, peak months.

All are single aggregations over the ledger (partial aggregation before the
shuffle), with conditional sums instead of ``pivot`` so one pass suffices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import spread
from ..functions.ledger import BUY, SELL, is_side, month_start
from ..functions.money import QTY, exact_mean2, r2, ratio2


def trade_volume(trades: DataFrame, by: list[str | Column], where: Column | None = None) -> DataFrame:
    """Per ``by``: trades with an id, rounded total and rounded mean quantity."""
    rows = trades if where is None else trades.where(where)
    sums = rows.groupBy(*by).agg(
        F.count("txn_id").alias("transaction_count"),
        F.sum("quantity").alias("qty_sum"),
        F.count("quantity").alias("qty_count"))
    keys = sums.columns[: len(by)]
    return sums.select(*keys, "transaction_count",
                       r2(F.col("qty_sum")).alias("transaction_qty"),
                       exact_mean2("qty_sum", "qty_count").alias("avg_transaction_qty"))


def side_pivot(trades: DataFrame, by: list[str], tickers: list[str],
               sides: tuple[str, ...] = (BUY, SELL)) -> DataFrame:
    """Quantity per ticker and side as columns, e.g. ``btc_buy_qty``.

    Rows of other tickers or sides add 0, so a column is null only when every
    row of the group matches it with a null quantity.
    """
    q = F.col("quantity").cast(QTY)
    aggs = []
    for t in tickers:
        for s in sides:
            hit = (F.col("ticker") == t) & is_side("txn_type", s)
            aggs.append(F.sum(F.when(hit, q).otherwise(F.lit(0).cast(QTY)))
                        .cast("double").alias(f"{t.lower()}_{s.lower()}_qty"))
    return trades.groupBy(*by).agg(*aggs)


def side_totals(trades: DataFrame, by: list[str]) -> DataFrame:
    """Exact bought and sold quantity per ``by``.

    ``bought_all`` adds 0 for rows of other sides (null only when every row is
    a purchase with a null quantity); ``bought`` is the sum of non-null
    purchase quantities, 0 when there are none.  Likewise for sales.
    """
    q = F.col("quantity").cast(QTY)
    zero = F.lit(0).cast(QTY)
    aggs = []
    for label, side in (("bought", BUY), ("sold", SELL)):
        hit = is_side("txn_type", side)
        aggs += [F.sum(F.when(hit, q).otherwise(zero)).alias(f"{label}_all"),
                 F.coalesce(F.sum(F.when(hit, q)), zero).alias(label)]
    return trades.groupBy(*by).agg(*aggs)


def buy_sell_ratio(trades: DataFrame, by: list[str]) -> DataFrame:
    """Rounded bought / sold per ``by``; null when nothing (or null) was sold."""
    totals = side_totals(trades, by)
    return totals.select(*by, F.col("bought").cast("double").alias("bought"),
                         F.col("sold").cast("double").alias("sold"),
                         ratio2("bought_all", "sold_all").alias("buy_to_sell"),
                         ratio2("bought", "sold").alias("buy_to_sell_nonnull"))


def peak_months(trades: DataFrame, by: list[str], where: Column | None = None,
                qty_name: str = "qty") -> DataFrame:
    """Per ``by``, the calendar month(s) with the largest summed quantity, ties kept.

    A null monthly sum ranks above all numbers.  The ranking window runs over
    monthly aggregates (at most one row per month per group), never over raw
    trades.
    """
    rows = trades if where is None else trades.where(where)
    monthly = rows.groupBy(*by, month_start("txn_date").alias("txn_month")).agg(
        F.sum(F.col("quantity").cast(QTY)).alias("q"))
    w = Window.partitionBy(*by)
    has_null = F.max(F.col("q").isNull().cast("int")).over(w) == 1
    top = F.max("q").over(w)
    keep = F.when(has_null, F.col("q").isNull()).otherwise(F.col("q") == top)
    return (monthly.withColumn("_keep", keep).where("_keep")
            .select(*by, "txn_month", F.col("q").cast("double").alias(qty_name)))


def activity_streaks(trades: DataFrame) -> DataFrame:
    """Per member: active days and the longest run of consecutive trading days.

    Gaps and islands over distinct (member, day) pairs: a day minus its rank
    among the member's days is constant within a run.  The window holds one
    row per active day of one member, bounded by the calendar however many
    trades the member makes.  Ties on length keep the earliest run.
    """
    days = spread(trades.select("member_id", "txn_date").where(F.col("txn_date").isNotNull()).distinct(), "member_id")
    w = Window.partitionBy("member_id").orderBy("txn_date")
    islands = days.withColumn("island", F.date_sub("txn_date", F.row_number().over(w)))
    runs = islands.groupBy("member_id", "island").agg(
        F.count("*").alias("length"), F.min("txn_date").alias("start"),
        F.max("txn_date").alias("end"))
    order = F.struct(F.col("length"),
                     (-F.datediff("start", F.lit(dt.date(1970, 1, 1)))).alias("early"))
    best = F.max_by(F.struct("length", "start", "end"), order)
    return (runs.groupBy("member_id")
            .agg(F.sum("length").alias("active_days"), best.alias("b"))
            .select("member_id", "active_days", F.col("b.length").alias("longest_streak"),
                    F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end")))


def cohort_retention(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Per month in which members began to trade, how many of them trade in each later month.

    Trades are reduced to the months of each known member first, so the window
    below sees at most one row per member and month.  Months up to the latest of
    all are listed, also those in which nobody of the cohort trades.
    """
    month = F.year("txn_date") * 12 + F.month("txn_date")
    traded = trades.where("txn_date is not null").select("member_id", month.alias("month")).distinct()
    months = (spread(traded, "member_id").join(members.select("member_id").distinct(), "member_id")
              .withColumn("first", F.min("month").over(Window.partitionBy("member_id"))))
    active = months.groupBy("first", (F.col("month") - F.col("first")).alias("since")).agg(F.count("*").alias("n"))
    cohorts = active.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("since", "n"))).alias("by_month"))
    latest = F.max(F.col("first") + F.array_max(F.map_keys("by_month"))).over(Window.partitionBy())
    rows = cohorts.withColumn("latest", latest).select(
        "first", "by_month", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("first"))).alias("months_since"))
    counted = rows.select("first", "months_since", F.col("by_month")[0].alias("cohort_size"),
                          F.coalesce(F.try_element_at("by_month", F.col("months_since")), F.lit(0)).alias("active_members"))
    start = F.make_date(F.floor((F.col("first") - 1) / 12).cast("int"), (F.col("first") - 1) % 12 + 1, F.lit(1))
    return counted.select(start.alias("cohort_month"), "months_since", "cohort_size", "active_members",
                          ratio2("active_members", "cohort_size", factor=100).alias("retention"))
