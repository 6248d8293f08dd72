"""Jobs that write report tables, replacing the previous run.

Each job reads the ledger under its declared schema (failing on a mismatch),
builds its reports with the same functions as the named queries and writes
them as Parquet: every run is a new ``run=<id>`` folder under the given
path and ``coinfolio.sources.read_latest`` reads the newest, so a run
replaces the previous one without deleting anything.  Nothing is written
elsewhere except stream or merge state under the session's shared folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import quality as Q
from ..operators.approx import monthly_trader_sketches, traders_in_period
from ..sources.sinks import drop_session_table, new_work_dir, read_latest, session_table, shared_dir, write_table
from ..sources.tables import TRADES_SCHEMA, load_ledger, read_trades
from ..streaming.merges import current_trades, holdings_table, merge_latest, upsert_holdings
from . import portfolio_reports, price_reports, strategy_reports
from .sqltext import dbl, qty


def write_scorecards(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the all-member scorecard table to ``out_dir``."""
    write_table(strategy_reports.all_trader_scorecards(spark, data_dir), out_dir)


def build_year_end_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the year-end price, yearly flow and running-holdings tables under ``out_dir``."""
    write_table(price_reports.year_end_prices(spark, data_dir), os.path.join(out_dir, "year_end_prices"))
    write_table(portfolio_reports.yearly_net_flows(spark, data_dir),
                os.path.join(out_dir, "yearly_net_flows"))
    write_table(portfolio_reports.cumulative_holdings(spark, data_dir),
                os.path.join(out_dir, "cumulative_holdings"))


YEAR_END_TABLES = ("year_end_prices", "yearly_net_flows", "cumulative_holdings")


def register_year_end_tables(spark: SparkSession, data_dir: str) -> None:
    """Build the three year-end tables as session tables for ``spark.sql``.

    Rebuilding replaces them; ``drop_year_end_tables`` forgets them.
    """
    session_table(spark, price_reports.year_end_prices(spark, data_dir), "year_end_prices")
    session_table(spark, portfolio_reports.yearly_net_flows(spark, data_dir), "yearly_net_flows")
    session_table(spark, portfolio_reports.cumulative_holdings(spark, data_dir),
                  "cumulative_holdings")


def drop_year_end_tables(spark: SparkSession) -> None:
    for name in YEAR_END_TABLES:
        drop_session_table(spark, name)


def write_priced_trades(spark: SparkSession, data_dir: str, out_dir: str,
                        name: str = strategy_reports.TRADER_NAME) -> None:
    """Write one member name's priced trades, the base of its scorecard."""
    write_table(strategy_reports.priced_trades_for(spark, data_dir, name), out_dir)


def quarantine_trades(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Check the trade feed once and write it parted into clean and held rows; ``checked_trades`` reads both."""
    led = load_ledger(spark, data_dir)
    write_table(Q.quarantine_checks(led.trades, led.members, led.prices), out_dir, partition_by=["held"])


def checked_trades(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The clean trades, and the quarantined ones with reasons; each reads only its own part of the table."""
    schema = T.StructType([*TRADES_SCHEMA, T.StructField("reasons", T.ArrayType(T.StringType())),
                           T.StructField("held", T.BooleanType())])
    return Q.split_quarantine(read_latest(spark, out_dir, schema))


# --------------------------------------------------------------------------
# Reports that build a table: each writes it anew and returns what it holds
# --------------------------------------------------------------------------

def built_table(spark: SparkSession, data_dir: str, label: str) -> str:
    """The folder under the session's shared folder that holds a table built from ``data_dir``, the same for every run."""
    return os.path.join(shared_dir(spark), "coinfolio-tables", hashlib.sha256(data_dir.encode()).hexdigest()[:16], label)


def _built(rows: DataFrame, data_dir: str, label: str) -> DataFrame:
    """Write rows as a new run of their table, which replaces the previous one, and read it back."""
    table = built_table(rows.sparkSession, data_dir, label)
    write_table(rows, table)
    return read_latest(rows.sparkSession, table)


def scorecard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-member scorecard table."""
    return _built(strategy_reports.all_trader_scorecards(spark, data_dir), data_dir, "scorecards")


def year_end_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each ticker's price on its last December market day."""
    return _built(price_reports.year_end_prices(spark, data_dir), data_dir, "year-end-prices")


def yearly_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each name's net quantity per year and ticker."""
    return _built(portfolio_reports.yearly_net_flows(spark, data_dir), data_dir, "yearly-flows")


def running_holdings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each name's holdings, year by year."""
    return _built(portfolio_reports.cumulative_holdings(spark, data_dir), data_dir, "running-holdings")


def priced_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one member name's table of priced trades."""
    return _built(strategy_reports.priced_trades(spark, data_dir), data_dir, "priced-trades")


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of clean and quarantined trades; returns the latter."""
    table = built_table(spark, data_dir, "checked-trades")
    quarantine_trades(spark, data_dir, table)
    return checked_trades(spark, table)[1]


def current_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trade feed into a new current-trades table, the latest version of each id winning."""
    table = new_work_dir(spark, "current-trades")
    merge_latest(spark, read_trades(spark, data_dir), table)
    return current_trades(spark, table)


def repaired_trades_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the repaired ledger: one spelling of ids, tickers and sides, and each trade once."""
    return _built(Q.repair_trades(read_trades(spark, data_dir)), data_dir, "repaired-trades")


def approx_traders_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small summary of the traders of each month, and answer every period of months from these."""
    return traders_in_period(_built(monthly_trader_sketches(read_trades(spark, data_dir)), data_dir, "monthly-traders"))


def holdings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trades, one arrival day at a time, into a fresh holdings table.

    The table lives under the session's shared folder; see
    ``coinfolio.streaming.merges.upsert_holdings`` for the merge itself.
    """
    table_dir = new_work_dir(spark, "holdings")
    upsert_holdings(spark, read_trades(spark, data_dir), table_dir)
    return holdings_table(spark, table_dir)


HOLDINGS_UPSERT_SQL = f"""
WITH s AS (
    SELECT member_id, ticker,
           coalesce(sum({qty()}) FILTER (WHERE txn_type = 'BUY'), 0) AS b,
           coalesce(sum({qty()}) FILTER (WHERE txn_type = 'SELL'), 0) AS s,
           max(txn_time) AS last_txn_time
    FROM trades GROUP BY member_id, ticker)
SELECT member_id, ticker, {dbl('b', 8)} AS bought_qty, {dbl('s', 8)} AS sold_qty,
       {dbl('b - s', 8)} AS net_qty, last_txn_time
FROM s"""
