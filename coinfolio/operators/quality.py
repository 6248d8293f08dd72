"""Ledger hygiene: duplicate ids, latest versions, price coverage, quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast, fits
from ..sources.sinks import cut_lineage
from ..functions.ledger import BUY, SELL, signed_qty

TRADE_COLUMNS = ["txn_id", "member_id", "ticker", "txn_date", "txn_type", "quantity",
                 "percentage_fee", "txn_time", "recorded_at"]


def duplicate_txn_ids(trades: DataFrame) -> DataFrame:
    """Trade ids found in two or more rows, with their count of distinct versions.

    Ids are counted first, alone, and only the rows of repeated ids are then
    read in full: identical rows collapse (nulls compare equal in a grouping)
    and versions are counted per id.
    """
    repeated = cut_lineage(trades.sparkSession, trades.where(F.col("txn_id").isNotNull()).groupBy("txn_id")
                           .agg(F.count("*").alias("rows")).where("rows > 1").select("txn_id"))
    versions = (trades.join(bounded_broadcast(repeated), "txn_id", "left_semi").groupBy(*TRADE_COLUMNS).agg(F.count("*").alias("n")))
    return (versions.groupBy("txn_id")
            .agg(F.sum("n").alias("copies"), F.count("*").alias("versions"),
                 F.min("recorded_at").alias("first_recorded_at"),
                 F.max("recorded_at").alias("last_recorded_at"))
            .where(F.col("copies") >= 2))


LATEST_ORDER = ["recorded_at", "member_id", "ticker", "txn_date", "txn_type", "quantity",
                "percentage_fee", "txn_time"]


def latest_versions(trades: DataFrame) -> DataFrame:
    """The row with the greatest ``recorded_at`` per non-null ``txn_id``.

    One aggregate -- the maximum of the row as a struct led by
    ``recorded_at`` -- rather than a window, so the result is independent of
    arrival order.  Ids are nearly unique, so rows are dealt out by id first
    and sorted once instead of before and after a shuffle.  Rows tied on ``recorded_at`` are
    settled by the remaining columns in order (a null counts lowest), so
    reruns pick the same row.
    """
    latest = F.max(F.struct(*LATEST_ORDER))
    return (trades.where(F.col("txn_id").isNotNull()).repartition("txn_id")
            .groupBy("txn_id").agg(latest.alias("r"))
            .select("txn_id", *[F.col(f"r.{c}").alias(c) for c in LATEST_ORDER])
            .select(*TRADE_COLUMNS))


def _price_days(prices: DataFrame) -> DataFrame:
    return (prices.select("ticker", F.col("market_date").alias("txn_date"))
            .distinct().withColumn("priced", F.lit(True)))


def trade_price_coverage(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Per traded ticker: trades without a same-day price, against the price range."""
    days = bounded_broadcast(_price_days(prices), basis=prices)
    per_ticker = (trades.join(days, ["ticker", "txn_date"], "left")
                  .groupBy("ticker")
                  .agg(F.count("*").alias("trade_rows"),
                       F.count_if(F.col("priced").isNull()).alias("unpriced_rows"),
                       F.min("txn_date").alias("first_txn_date"),
                       F.max("txn_date").alias("last_txn_date")))
    ranges = prices.groupBy("ticker").agg(F.min("market_date").alias("price_first_date"),
                                          F.max("market_date").alias("price_last_date"))
    return per_ticker.join(bounded_broadcast(ranges, basis=prices), "ticker", "left")


QUARANTINE_CODES = ["bad_fee", "bad_quantity", "bad_side", "null_id", "null_time",
                    "unknown_member", "unpriced"]


def quarantine_checks(trades: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Every trade with ``reasons``, the sorted codes of the checks it fails, and ``held``, whether it fails any.

    Member existence: the ids of the ledger that are not in ``members`` are
    found first (distinct ids anti-joined to the member table -- only ids are
    shuffled) and checkpointed; when that set is proven small it is broadcast,
    so the trades are checked in the scan without shuffling them.  Otherwise
    every trade is left-joined to the member ids (a shuffle join; AQE splits a
    hot account's partition).  Price existence is a broadcast of the price
    days.
    """
    spark = trades.sparkSession
    ids = members.select("member_id").distinct()
    unknown = cut_lineage(spark, trades.select("member_id").distinct()
                          .join(ids, "member_id", "left_anti")
                          .withColumn("unknown", F.lit(True)))
    if fits(unknown):
        flagged = trades.join(F.broadcast(unknown), "member_id", "left")
        unknown_member = F.col("unknown").isNotNull() | F.col("member_id").isNull()
    else:
        flagged = trades.join(ids.withColumn("known", F.lit(True)), "member_id", "left")
        unknown_member = F.col("known").isNull()
    days = bounded_broadcast(_price_days(prices), basis=prices)
    rows = flagged.join(days, ["ticker", "txn_date"], "left")
    fee = F.col("percentage_fee")
    checks = {
        "bad_fee": fee.isNull() | (fee < 0) | (fee > 100),
        "bad_quantity": F.col("quantity").isNull() | (F.col("quantity") <= 0),
        "bad_side": ~F.coalesce(F.col("txn_type").isin(BUY, SELL), F.lit(False)),
        "null_id": F.col("txn_id").isNull(),
        "null_time": F.col("txn_time").isNull(),
        "unknown_member": unknown_member,
        "unpriced": F.col("priced").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(checks[c], F.lit(c)) for c in QUARANTINE_CODES]),
                       lambda x: x.isNotNull())
    return rows.select(*TRADE_COLUMNS, reasons.alias("reasons")).withColumn("held", F.size("reasons") > 0)


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean trades unchanged, quarantined rows with their reasons)."""
    clean = checked.where(~F.col("held")).select(*TRADE_COLUMNS)
    held = checked.where("held").select("txn_id", "member_id", "ticker", "txn_date",
                                        "recorded_at", "reasons")
    return clean, held


_LOWER = "abcdefghijklmnopqrstuvwxyz"


def mend_spelling(trades: DataFrame) -> DataFrame:
    """Ids, tickers and sides without blanks at both ends; tickers and sides in upper, member ids in lower case (ASCII letters only)."""
    upper = _LOWER.upper()

    def trimmed(name: str) -> Column:
        return F.btrim(F.col(name), F.lit(" \t\r\n"))

    return trades.select(*TRADE_COLUMNS).withColumns({
        "member_id": F.translate(trimmed("member_id"), upper, _LOWER),
        "ticker": F.translate(trimmed("ticker"), _LOWER, upper),
        "txn_type": F.translate(trimmed("txn_type"), _LOWER, upper)})


def newest_rows(trades: DataFrame) -> DataFrame:
    """Of the rows of one ``txn_id``, those with the greatest ``recorded_at``; rows without an id all stay."""
    newest = F.max("recorded_at").over(Window.partitionBy("txn_id"))
    named = (trades.where("txn_id is not null").withColumn("newest", newest)
             .where(F.col("recorded_at") == F.col("newest")).drop("newest"))
    return named.union(trades.where("txn_id is null"))


def repair_trades(trades: DataFrame) -> DataFrame:
    """The ledger with ids, tickers and sides spelt alike, and each trade once in its latest version."""
    return newest_rows(mend_spelling(trades)).distinct()


def holdings_restatement(trades: DataFrame) -> DataFrame:
    """Each holding as reported and as repaired, and what mended text, superseded versions and resent rows each change.

    A misspelt id or ticker keeps a row of its own, whose holding moves to the right one.
    """
    mended = mend_spelling(trades)
    newest = newest_rows(mended)
    states = [trades, mended, newest, newest.distinct()]
    rows = None
    for number, state in enumerate(states):
        sums = (state.groupBy("member_id", "ticker").agg(F.coalesce(F.sum(signed_qty()), F.lit(0)).cast("decimal(28,8)").alias("qty"))
                .withColumn("state", F.lit(number)))
        rows = sums if rows is None else rows.union(sums)
    after = [F.coalesce(F.sum(F.when(F.col("state") == i, F.col("qty"))), F.lit(0)).cast("decimal(28,8)") for i in range(len(states))]
    changes = [after[i] - after[i - 1] for i in (1, 2, 3)]
    names = ["reported_qty", "spelling_qty", "version_qty", "repeat_qty", "repaired_qty"]
    return rows.groupBy("member_id", "ticker").agg(
        *[qty.cast("double").alias(name) for name, qty in zip(names, [after[0], *changes, after[3]])])
