"""Reports on what members earned and may lose: profits of sales, yearly returns, capital gains, value at risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cost_basis as C
from ..operators import risk
from ..operators.strategies import END_DAY
from ..sources.tables import load_ledger


def _matched(spark: SparkSession, data_dir: str) -> DataFrame:
    led = load_ledger(spark, data_dir)
    return C.matched_trades(led.trades, led.members, led.prices)


def member_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and ticker, the profit of sales over the average cost of the units held before each."""
    return C.realized_profit(_matched(spark, data_dir))


def member_money_weighted_return(spark: SparkSession, data_dir: str, day=END_DAY) -> DataFrame:
    """Each member's yearly return on the money put in, whenever it was put in."""
    return C.money_weighted_return(_matched(spark, data_dir), load_ledger(spark, data_dir).prices, day)


def capital_gains_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gain of every unit sold over the purchase it came from, first bought first sold."""
    return C.capital_gains(_matched(spark, data_dir))


def member_value_at_risk(spark: SparkSession, data_dir: str, day=END_DAY) -> DataFrame:
    """The one-day loss that each member's portfolio would have exceeded on at most 5% of past market days."""
    led = load_ledger(spark, data_dir)
    return risk.value_at_risk(led.trades, led.members, led.prices, day)
