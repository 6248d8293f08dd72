"""Holdings and valuation reports: top holders, regional values, year-end tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.money import position_value, r2
from ..functions.money import ratio2 as exact_ratio2
from ..operators import market as M
from ..operators import portfolio as PF
from ..sources.tables import load_ledger
from .sqltext import dbl, price, ratio2, signed_qty
from .sqltext import r2 as sql_r2

BTC = "BTC"
ETH = "ETH"
THROUGH = 2020
AS_OF = dt.date(2021, 8, 29)
RANK_REGIONS = ["Australia", "United States"]
RANK_TICKERS = [BTC, ETH]
YEARS = [2017, 2018, 2019, 2020]


# --------------------------------------------------------------------------
# Net holdings
# --------------------------------------------------------------------------

def top_holders(spark: SparkSession, data_dir: str, ticker: str = BTC, k: int = 3) -> DataFrame:
    """The ``k`` member names with the largest unrounded net ``ticker`` quantity."""
    led = load_ledger(spark, data_dir)
    held = PF.net_positions_by_member_attr(led.trades.where(F.col("ticker") == ticker),
                                           led.members, ["first_name"])
    return (held.select("first_name", F.col("net_qty").cast("double").alias("holding_qty"))
            .orderBy(F.col("holding_qty").desc_nulls_first(), F.col("first_name").asc_nulls_last())
            .limit(k))


TOP_HOLDERS_SQL = f"""
SELECT m.first_name, {dbl(f'sum({signed_qty("t.quantity", "t.txn_type")})', 8)} AS holding_qty
FROM trades t JOIN members m ON t.member_id = m.member_id
WHERE t.ticker = '{BTC}'
GROUP BY m.first_name
ORDER BY holding_qty DESC NULLS FIRST, first_name ASC NULLS LAST LIMIT 3"""


def top_holders_by_ticker(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per ticker, the members with the ``k`` largest net quantities, ties kept.

    ``rank() <= k`` lets Spark keep only the top rows of each ticker in every
    task before the shuffle, so a popular ticker stays cheap.
    """
    led = load_ledger(spark, data_dir)
    per_member = PF.net_positions(led.trades, ["ticker", "member_id"]).where(
        F.col("net_qty").isNotNull())
    known = per_member.join(led.members.select("member_id", "first_name"), "member_id")
    w = Window.partitionBy("ticker").orderBy(F.col("net_qty").desc())
    return (known.withColumn("holder_rank", F.rank().over(w)).where(F.col("holder_rank") <= k)
            .select("ticker", "member_id", "first_name",
                    F.col("net_qty").cast("double").alias("holding_qty"), "holder_rank"))


TOP_HOLDERS_BY_TICKER_SQL = f"""
WITH h AS (
    SELECT t.ticker, t.member_id, any_value(m.first_name) AS first_name,
           sum({signed_qty("t.quantity", "t.txn_type")}) AS q
    FROM trades t JOIN members m ON t.member_id = m.member_id
    GROUP BY t.ticker, t.member_id HAVING q IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY ticker ORDER BY q DESC)::INTEGER AS holder_rank FROM h)
SELECT ticker, member_id, first_name, {dbl('q', 8)} AS holding_qty, holder_rank
FROM r WHERE holder_rank <= 3"""


def _region_net(spark: SparkSession, data_dir: str, tickers: list[str] | None):
    led = load_ledger(spark, data_dir)
    trades = led.trades if tickers is None else led.trades.where(F.col("ticker").isin(tickers))
    net = PF.net_positions_by_member_attr(trades, led.members, ["region"], ["ticker"])
    return net, led


def region_value_latest(spark: SparkSession, data_dir: str, ticker: str = ETH) -> DataFrame:
    """Net ``ticker`` quantity per member region and its value at the latest price."""
    net, led = _region_net(spark, data_dir, [ticker])
    latest = bounded_broadcast(M.latest_prices(led.prices.where(F.col("ticker") == ticker)),
                               basis=led.prices)
    return (net.join(latest, "ticker")
            .select("region", r2(F.col("net_qty")).alias("eth_qty"),
                    r2(position_value(F.col("net_qty"), F.col("price"))).alias("eth_value"))
            .orderBy(F.col("eth_value").desc_nulls_first()))


_LATEST_ETH_SQL = (f"SELECT price FROM prices WHERE ticker = '{ETH}' AND market_date IS NOT NULL "
                   "ORDER BY market_date DESC, price DESC NULLS LAST LIMIT 1")

REGION_VALUE_LATEST_SQL = f"""
WITH p AS ({_LATEST_ETH_SQL}),
s AS (SELECT m.region, sum({signed_qty("t.quantity", "t.txn_type")}) AS s
      FROM trades t JOIN members m ON t.member_id = m.member_id
      WHERE t.ticker = '{ETH}' GROUP BY m.region)
SELECT s.region, {sql_r2('s.s', 8)} AS eth_qty, {sql_r2(f's.s * {price("p.price")}', 10)} AS eth_value
FROM s CROSS JOIN p"""


def region_avg_value_latest(spark: SparkSession, data_dir: str, ticker: str = ETH) -> DataFrame:
    """Regional ``ticker`` value at the latest price, and that value per member.

    The rounded value is divided by every member of the region, holders or not;
    the null region is dropped.
    """
    net, led = _region_net(spark, data_dir, [ticker])
    latest = bounded_broadcast(M.latest_prices(led.prices.where(F.col("ticker") == ticker)),
                               basis=led.prices)
    valued = net.join(latest, "ticker").select(
        "region", F.round(position_value(F.col("net_qty"), F.col("price")), 2).alias("v"))
    heads = led.members.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count("*").alias("heads"))
    return (valued.join(heads, "region")
            .select("region", F.col("v").cast("double").alias("eth_value"),
                    exact_ratio2("v", "heads").alias("avg_eth_value"))
            .orderBy(F.col("avg_eth_value").desc_nulls_first()))


REGION_AVG_VALUE_LATEST_SQL = f"""
WITH p AS ({_LATEST_ETH_SQL}),
s AS (SELECT m.region, sum({signed_qty("t.quantity", "t.txn_type")}) AS s
      FROM trades t JOIN members m ON t.member_id = m.member_id
      WHERE t.ticker = '{ETH}' GROUP BY m.region),
v AS (SELECT s.region,
             (CASE WHEN s.s * {price("p.price")} < 0 THEN -1 ELSE 1 END)
               * ((abs(s.s * {price("p.price")}) + 50000000) // 100000000) AS cents
      FROM s CROSS JOIN p),
c AS (SELECT region, count(*) AS heads FROM members GROUP BY region)
SELECT v.region, (v.cents)::DOUBLE / 100 AS eth_value, {ratio2('v.cents', 2, 'c.heads', 0)} AS avg_eth_value
FROM v JOIN c ON v.region = c.region"""


def region_ticker_value_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and ticker: net quantity and its value at the ticker's latest price."""
    net, led = _region_net(spark, data_dir, None)
    latest = bounded_broadcast(M.latest_prices(led.prices), basis=led.prices)
    return net.join(latest, "ticker").select(
        "region", "ticker", r2(F.col("net_qty")).alias("net_qty"), "latest_date",
        r2(position_value(F.col("net_qty"), F.col("price"))).alias("value"))


REGION_TICKER_VALUE_LATEST_SQL = f"""
WITH d AS (SELECT ticker, max(market_date) AS latest_date FROM prices GROUP BY ticker),
l AS (SELECT d.ticker, d.latest_date, max(p.price) AS price
      FROM d JOIN prices p ON p.ticker = d.ticker AND p.market_date = d.latest_date
      GROUP BY d.ticker, d.latest_date),
s AS (SELECT m.region, t.ticker, sum({signed_qty("t.quantity", "t.txn_type")}) AS s
      FROM trades t JOIN members m ON t.member_id = m.member_id GROUP BY m.region, t.ticker)
SELECT s.region, s.ticker, {sql_r2('s.s', 8)} AS net_qty, l.latest_date,
       {sql_r2(f's.s * {price("l.price")}', 10)} AS value
FROM s JOIN l ON s.ticker = l.ticker"""


def holdings_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF) -> DataFrame:
    """Net holding per known member and ticker from trades up to ``day``, valued that day."""
    led = load_ledger(spark, data_dir)
    return PF.holdings_as_of(led.trades, led.members, led.prices, day)


HOLDINGS_AS_OF_SQL = f"""
WITH h AS (SELECT member_id, ticker, sum({signed_qty()}) AS q FROM trades
           WHERE txn_date <= DATE '{AS_OF}' AND member_id IN (SELECT member_id FROM members)
           GROUP BY ALL),
p AS (SELECT ticker, max(price) AS price FROM prices WHERE market_date = DATE '{AS_OF}' GROUP BY ticker)
SELECT h.member_id, h.ticker, {sql_r2('h.q', 8)} AS holding, p.price::DOUBLE AS price,
       {sql_r2(f'h.q * {price("p.price")}', 10)} AS value
FROM h LEFT JOIN p ON h.ticker = p.ticker"""


# --------------------------------------------------------------------------
# Year-end tables and valuations
# --------------------------------------------------------------------------

def _flows(spark: SparkSession, data_dir: str):
    led = load_ledger(spark, data_dir)
    return PF.yearly_flows(led.trades, led.members, led.prices, THROUGH), led


def yearly_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per name, region, year and ticker through 2020, with the year's close."""
    flows, _ = _flows(spark, data_dir)
    return flows.select("first_name", "region", F.col("txn_year").cast("int").alias("txn_year"),
                        "ticker", F.col("adjusted_qty").cast("double").alias("adjusted_qty"),
                        F.col("price").cast("double").alias("price"))


def cumulative_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net quantity per name and ticker in year order, from the yearly flows.

    Rows tied on year (several regions or year-end prices) run in region, then
    price order.
    """
    flows, _ = _flows(spark, data_dir)
    out = PF.cumulative_holdings(flows)
    return out.select("first_name", "region", F.col("txn_year").cast("int").alias("txn_year"),
                      "ticker", F.col("quantity").cast("double").alias("quantity"),
                      F.col("cummulative_qty").cast("double").alias("cummulative_qty"))


def _valued(spark: SparkSession, data_dir: str, year: int, all_years: bool = False):
    flows, led = _flows(spark, data_dir)
    if all_years:
        flows = flows.where(F.col("txn_year") <= THROUGH)
    return PF.flows_valued(flows, led.prices, year)


def member_value_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member name, all yearly flows through 2020 valued at the 2020 closes."""
    valued = _valued(spark, data_dir, THROUGH)
    return (PF.portfolio_value(valued, ["first_name"])
            .select("first_name", r2(F.col("value")).alias("portfolio_value"))
            .orderBy(F.col("portfolio_value").desc_nulls_first()))


def region_value_year_end(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Per region, flows through ``year`` valued at that year's closes."""
    valued = _valued(spark, data_dir, year)
    return (PF.portfolio_value(valued, ["region"])
            .select("region", r2(F.col("value")).alias("portfolio_value"))
            .orderBy(F.col("portfolio_value").desc_nulls_first()))


def member_region_share(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Each name's percentage of its region's value at the end of ``year``."""
    valued = _valued(spark, data_dir, year).where(F.col("region").isNotNull())
    shares = PF.contribution(PF.portfolio_value(valued, ["first_name", "region"]), ["region"])
    return (shares.select("region", "first_name", r2(F.col("group_value")).alias("region_value"),
                          "contribution")
            .orderBy(F.col("region_value").desc_nulls_first(),
                     F.col("contribution").desc_nulls_first()))


def member_region_share_by_ticker(spark: SparkSession, data_dir: str, year: int = 2017) -> DataFrame:
    """Each name's percentage of its region's value in each ticker at the end of ``year``."""
    valued = _valued(spark, data_dir, year).where(F.col("region").isNotNull())
    shares = PF.contribution(PF.portfolio_value(valued, ["first_name", "region", "ticker"]),
                             ["region", "ticker"])
    return (shares.select("region", "first_name", "ticker", "contribution")
            .orderBy(F.col("ticker").asc_nulls_last(), F.col("contribution").desc_nulls_first()))


def regional_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name in Australia and the United States: ranks of its yearly BTC and ETH flows."""
    flows, _ = _flows(spark, data_dir)
    return (PF.rank_matrix(flows, RANK_REGIONS, RANK_TICKERS, YEARS)
            .orderBy(F.col("region").asc_nulls_last(), F.col("btc2017").asc_nulls_last()))


def year_end_holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding per member, ticker and year end 2017-2020, valued at the year's close."""
    led = load_ledger(spark, data_dir)
    return PF.year_end_holdings(led.trades, led.members, led.prices, YEARS)


def monthly_holdings_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known member's holding of each ticker at each month end, valued then.

    Months run from the member's first trade month in the ticker through the
    ticker's last month with a price, carried through quiet months; the value
    uses the price of the month's last market day.
    """
    led = load_ledger(spark, data_dir)
    return PF.monthly_holdings(led.trades, led.members, led.prices)


MONTHLY_HOLDINGS_VALUE_SQL = f"""
WITH flows AS (
    SELECT member_id, ticker, date_trunc('month', txn_date)::DATE AS month, sum({signed_qty()}) AS q
    FROM trades WHERE member_id IN (SELECT member_id FROM members) GROUP BY ALL),
closes AS (
    SELECT ticker, date_trunc('month', market_date)::DATE AS month, max(market_date) AS price_date
    FROM prices WHERE market_date IS NOT NULL GROUP BY ALL),
cp AS (
    SELECT c.ticker, c.month, c.price_date, max(p.price) AS price
    FROM closes c JOIN prices p ON p.ticker = c.ticker AND p.market_date = c.price_date
    GROUP BY ALL),
lastm AS (SELECT ticker, max(month) AS last_month FROM closes GROUP BY ticker),
firsts AS (SELECT member_id, ticker, min(month) AS first_month FROM flows GROUP BY ALL),
grid AS (
    SELECT f.member_id, f.ticker,
           unnest(generate_series(f.first_month, l.last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM firsts f JOIN lastm l ON f.ticker = l.ticker),
h AS (
    SELECT g.member_id, g.ticker, g.month, sum(fl.q) AS q
    FROM grid g JOIN flows fl
      ON fl.member_id = g.member_id AND fl.ticker = g.ticker AND fl.month <= g.month
    GROUP BY ALL)
SELECT h.member_id, h.ticker, h.month, cp.price_date, {dbl('h.q', 8)} AS holding,
       cp.price::DOUBLE AS month_end_price, {sql_r2(f'h.q * {price("cp.price")}', 10)} AS value
FROM h JOIN cp ON h.ticker = cp.ticker AND h.month = cp.month"""


def holdings_known_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past month-end report of holdings, as the ledger knew them then."""
    return PF.holdings_known_at(load_ledger(spark, data_dir).trades)


def traded_value_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traded value by region, ticker and year, with every subtotal and the grand total."""
    led = load_ledger(spark, data_dir)
    return PF.traded_value_subtotals(led.trades, led.members, led.prices)
