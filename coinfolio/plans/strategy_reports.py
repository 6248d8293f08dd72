"""Trader scorecards and strategy returns.

Each report is a function of ``(spark, data_dir)`` returning a DataFrame; a
``*_SQL`` constant beside it states the same result in DuckDB SQL over views
named ``members``, ``prices`` and ``trades`` (tests compare the two).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import strategies as S
from ..sources.tables import load_ledger
from .sqltext import pct, price, qty, r2, ratio2, signed_qty

END = "DATE '2021-08-29'"
START = "DATE '2017-01-01'"
HOLD_NAME = "Kavira"
BULL_NAME = "Dessel"
TRADER_NAME = "Namiro"


def all_trader_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of every member name and ticker, valued on 2021-08-29.

    Namesakes merge into one scorecard, which then repeats for each member of
    that name with the member's region.
    """
    led = load_ledger(spark, data_dir)
    return S.all_member_scorecards(led.trades, led.members, led.prices, S.END_DAY)


def member_id_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard per member id and ticker, so namesakes stay apart."""
    led = load_ledger(spark, data_dir)
    return S.all_member_scorecards(led.trades, led.members, led.prices, S.END_DAY, by="member_id")


# --------------------------------------------------------------------------
# One trader
# --------------------------------------------------------------------------

def priced_trades_for(spark: SparkSession, data_dir: str, name: str = TRADER_NAME) -> DataFrame:
    """Trades of members named ``name`` at every same-day price row."""
    led = load_ledger(spark, data_dir)
    return S.priced_trades(led.trades, S.members_named(led.members, name), led.prices)


def priced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades of members named Namiro at every same-day price row."""
    return priced_trades_for(spark, data_dir)


def _priced_sql(name: str) -> str:
    return f"""
    SELECT m.first_name, t.txn_date, t.ticker, t.txn_type, t.quantity, t.percentage_fee, p.price
    FROM trades t
    JOIN members m ON t.member_id = m.member_id AND m.first_name = '{name}'
    JOIN prices p ON t.ticker = p.ticker AND t.txn_date = p.market_date"""


PRICED_TRADES_SQL = _priced_sql(TRADER_NAME)


def _side_sql(where: str, count_name: str, qty_name: str, value_name: str,
              with_side: bool = False) -> str:
    side = ", txn_type" if with_side else ""
    return f"""
WITH pt AS ({_priced_sql(TRADER_NAME)}),
s AS (
    SELECT first_name, ticker{side}, count(*) AS n, sum({qty()}) AS q,
           sum({qty()} * {price()}) AS v, sum({qty()} * {price()} * {pct()}) AS f
    FROM pt {where} GROUP BY ALL)
SELECT first_name, ticker{side}, n AS {count_name}, {r2('q', 8)} AS {qty_name},
       {r2('v', 10)} AS {value_name}, {r2('f', 14)} AS fee,
       {ratio2('v', 10, 'q', 8)} AS dollar_per_unit
FROM s"""


def trader_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase count, quantity, investment, fee and cost per unit per ticker."""
    summary = S.side_summary(priced_trades(spark, data_dir).where(F.col("txn_type") == "BUY"),
                             ["first_name", "ticker"])
    return summary.select("first_name", "ticker", F.col("_count").alias("purchase_count"),
                          F.col("_qty").alias("purchase_qty"), F.col("_value").alias("investment"),
                          "fee", "dollar_per_unit")


TRADER_PURCHASES_SQL = _side_sql("WHERE txn_type = 'BUY'", "purchase_count", "purchase_qty",
                                 "investment")


def trader_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale count, quantity, revenue, fee and average selling price per ticker."""
    summary = S.side_summary(priced_trades(spark, data_dir).where(F.col("txn_type") == "SELL"),
                             ["first_name", "ticker"])
    return summary.select("first_name", "ticker", F.col("_count").alias("sales_count"),
                          F.col("_qty").alias("sales_qty"), F.col("_value").alias("revenue"),
                          "fee", "dollar_per_unit")


TRADER_SALES_SQL = _side_sql("WHERE txn_type = 'SELL'", "sales_count", "sales_qty", "revenue")


def trader_side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sides (every side value) of the trader's priced trades in one table."""
    return S.side_summary(priced_trades(spark, data_dir), ["first_name", "ticker", "txn_type"])


TRADER_SIDE_SUMMARY_SQL = _side_sql("", "_count", "_qty", "_value", with_side=True)


def trader_final_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net priced position per ticker and its value at each 2021-08-29 price."""
    led = load_ledger(spark, data_dir)
    priced = S.priced_trades(led.trades, S.members_named(led.members, TRADER_NAME), led.prices)
    return S.final_value(priced, led.prices, S.END_DAY)


TRADER_FINAL_VALUE_SQL = f"""
WITH pt AS ({_priced_sql(TRADER_NAME)})
SELECT pt.ticker, {r2(f'sum({signed_qty()})', 8)} AS final_holdings,
       {r2(f'sum({signed_qty()}) * {price("p.price")}', 10)} AS final_portfolio_value
FROM pt JOIN prices p ON pt.ticker = p.ticker AND p.market_date = {END}
GROUP BY pt.ticker, p.price"""


def trader_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trader's scorecard per ticker (no ticker column), from priced trades only."""
    led = load_ledger(spark, data_dir)
    priced = S.priced_trades(led.trades, S.members_named(led.members, TRADER_NAME), led.prices)
    return S.trader_scorecard(priced, led.prices, S.END_DAY).select(
        "first_name", *S.SCORECARD_METRICS)


# --------------------------------------------------------------------------
# Buy-and-hold and buy-only
# --------------------------------------------------------------------------

def _named_trades(spark: SparkSession, data_dir: str, name: str):
    led = load_ledger(spark, data_dir)
    people = S.members_named(led.members, name).select("member_id", "first_name")
    return S.attach_members(led.trades, people), led


def hold_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold return of the name Kavira from 2017-01-01 to 2021-08-29."""
    trades, led = _named_trades(spark, data_dir, HOLD_NAME)
    return S.hold_strategy(trades, led.prices, "first_name", S.START_DAY, S.END_DAY)


def all_member_hold_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold return of every member id.

    Returns are computed per member id first and then kept for known members,
    so the member check joins one row per member rather than every trade.
    """
    led = load_ledger(spark, data_dir)
    per_member = S.hold_strategy(led.trades, led.prices, "member_id", S.START_DAY, S.END_DAY)
    return per_member.join(led.members.select("member_id"), "member_id", "left_semi")


def bull_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-only return of the name Dessel per ticker, valued on 2021-08-29."""
    trades, led = _named_trades(spark, data_dir, BULL_NAME)
    return S.bull_strategy(trades, led.prices, "first_name", S.END_DAY)


def _bull_sql(key: str, member_filter: str) -> str:
    return f"""
WITH s AS (
    SELECT m.{key} AS k, t.ticker,
           sum({qty('t.quantity')} * {price('p.price')}) AS i,
           sum({price('p.price')} * {pct('t.percentage_fee')}) AS f,
           sum({qty('t.quantity')} * {price('e.price')}) AS v,
           sum({qty('t.quantity')}) AS q
    FROM trades t
    JOIN members m ON t.member_id = m.member_id {member_filter}
    JOIN prices p ON t.ticker = p.ticker AND t.txn_date = p.market_date
    JOIN prices e ON t.ticker = e.ticker AND e.market_date = {END}
    WHERE t.txn_type = 'BUY'
    GROUP BY ALL)
SELECT k AS {key}, ticker, {r2('i', 10)} AS investment, {r2('f', 6)} AS fee,
       {r2('v', 10)} AS final_value, {ratio2('v', 10, 'i', 10)} AS profitability,
       {ratio2('i', 10, 'q', 8)} AS cost_per_unit
FROM s"""


BULL_STRATEGY_SQL = _bull_sql("first_name", f"AND m.first_name = '{BULL_NAME}'")


def all_member_bull_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-only return of every member id and ticker, for known members."""
    led = load_ledger(spark, data_dir)
    per_member = S.bull_strategy(led.trades, led.prices, "member_id", S.END_DAY)
    return per_member.join(led.members.select("member_id"), "member_id", "left_semi")


ALL_MEMBER_BULL_STRATEGY_SQL = _bull_sql("member_id", "")


def monthly_fees_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fees paid per member region and month on priced BUY and SELL trades.

    Counts priced trades (once per same-day price row), the traded value and
    the fees, and the effective fee rate as a percentage of value.  Trades of
    unknown members drop out; a null region is its own group.
    """
    led = load_ledger(spark, data_dir)
    return S.fees_by_member_attr(led.trades, led.members, led.prices, "region")


MONTHLY_FEES_BY_REGION_SQL = f"""
WITH s AS (
    SELECT m.region, date_trunc('month', t.txn_date)::DATE AS month, count(*) AS n,
           sum({qty('t.quantity')} * {price('p.price')}) AS v,
           sum({qty('t.quantity')} * {price('p.price')} * {pct('t.percentage_fee')}) AS f
    FROM trades t
    JOIN members m ON t.member_id = m.member_id
    JOIN prices p ON t.ticker = p.ticker AND t.txn_date = p.market_date
    WHERE t.txn_type IN ('BUY', 'SELL')
    GROUP BY ALL)
SELECT region, month, n AS priced_trades, {r2('v', 10)} AS traded_value, {r2('f', 14)} AS fees,
       {ratio2('f', 14, 'v', 10, 100)} AS fee_rate_pct
FROM s"""


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member's return from holding, from buying only and from actual trading, and the best of them."""
    return S.compare_strategies(all_member_hold_strategy(spark, data_dir), all_member_bull_strategy(spark, data_dir),
                                member_id_scorecards(spark, data_dir))
