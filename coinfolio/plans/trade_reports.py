"""Ledger reports: counts, volumes, pivots, ratios, peaks and hygiene checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.ledger import SELL, is_side
from ..functions.money import r2 as r2_exact
from ..functions.money import trade_value
from ..operators import activity as A
from ..operators import approx as X
from ..operators import market as M
from ..operators import profiling as P
from ..operators import quality as Q
from ..operators import risk
from ..operators.portfolio import net_positions
from ..sources.tables import load_ledger, read_trades
from .sqltext import dbl, qty, r2, ratio2, signed_qty

BTC = "BTC"
ETH = "ETH"
SOLD_BELOW = 500


def trades_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten trade rows; a plain limit reads only as much as it needs."""
    return read_trades(spark, data_dir).limit(10)


def txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade rows with a trade id."""
    return read_trades(spark, data_dir).agg(F.count("txn_id").alias("txn_count"))


TXN_COUNT_SQL = "SELECT count(txn_id) AS txn_count FROM trades"


def txn_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trade ids."""
    return read_trades(spark, data_dir).agg(F.count_distinct("txn_id").alias("txn_count"))


TXN_DISTINCT_COUNT_SQL = "SELECT count(DISTINCT txn_id) AS txn_count FROM trades"


def txn_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trade day."""
    return read_trades(spark, data_dir).agg(F.min("txn_date").alias("min_date"),
                                            F.max("txn_date").alias("max_date"))


TXN_DATE_RANGE_SQL = "SELECT min(txn_date) AS min_date, max(txn_date) AS max_date FROM trades"


def txn_count_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC trades with an id per exact side value."""
    t = read_trades(spark, data_dir).where(F.col("ticker") == BTC)
    return t.groupBy("txn_type").agg(F.count("txn_id").alias("txn_count"))


TXN_COUNT_BY_SIDE_SQL = (
    f"SELECT txn_type, count(txn_id) AS txn_count FROM trades WHERE ticker = '{BTC}' GROUP BY txn_type")


def txn_yearly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC count, rounded total and mean quantity per year and side, by year."""
    t = read_trades(spark, data_dir)
    out = A.trade_volume(t, [F.year("txn_date").cast("int").alias("txn_year"), "txn_type"],
                         where=F.col("ticker") == BTC)
    return out.orderBy(F.col("txn_year").asc_nulls_last(), F.col("txn_type").asc_nulls_last())


def _volume_sql(keys: str, where: str) -> str:
    return f"""
SELECT {keys}, count(txn_id) AS transaction_count, {r2(f'sum({qty()})', 8)} AS transaction_qty,
       {ratio2(f'sum({qty()})', 8, 'count(quantity)', 0)} AS avg_transaction_qty
FROM trades {where} GROUP BY ALL"""


TXN_YEARLY_STATS_SQL = _volume_sql("year(txn_date)::INTEGER AS txn_year, txn_type",
                                   f"WHERE ticker = '{BTC}'")


def member_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, ticker and side value: count, rounded total and mean quantity."""
    return A.trade_volume(read_trades(spark, data_dir), ["member_id", "ticker", "txn_type"])


MEMBER_TRADE_VOLUME_SQL = _volume_sql("member_id, ticker, txn_type", "")


def txn_monthly_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded ETH quantity per month number and side, all years pooled."""
    t = read_trades(spark, data_dir).where(F.col("ticker") == ETH)
    out = (t.groupBy(F.month("txn_date").cast("int").alias("txn_month"), "txn_type")
           .agg(F.sum("quantity").alias("q"))
           .select("txn_month", "txn_type", F.round("q", 2).cast("double").alias("transaction_qty")))
    return out.orderBy(F.col("txn_month").asc_nulls_last(), F.col("txn_type").asc_nulls_last())


TXN_MONTHLY_QTY_SQL = f"""
SELECT month(txn_date)::INTEGER AS txn_month, txn_type, {r2(f'sum({qty()})', 8)} AS transaction_qty
FROM trades WHERE ticker = '{ETH}' GROUP BY ALL"""


def member_side_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id: BTC and ETH quantities bought and sold, as four columns."""
    return A.side_pivot(read_trades(spark, data_dir), ["member_id"], [BTC, ETH])


MEMBER_SIDE_PIVOT_SQL = "SELECT member_id, " + ", ".join(
    f"{dbl(f'sum(CASE WHEN ticker = {chr(39)}{t}{chr(39)} AND txn_type = {chr(39)}{s}{chr(39)} '
           f'THEN {qty()} ELSE 0 END)', 8)} AS {t.lower()}_{s.lower()}_qty"
    for t in (BTC, ETH) for s in ("BUY", "SELL")) + " FROM trades GROUP BY member_id"


def member_net_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id, unrounded net BTC quantity over all trades, largest first."""
    t = read_trades(spark, data_dir).where(F.col("ticker") == BTC)
    return (net_positions(t, ["member_id"])
            .select("member_id", F.col("net_qty").cast("double").alias("final_holding"))
            .orderBy(F.col("final_holding").desc_nulls_first()))


MEMBER_NET_HOLDING_SQL = f"""
SELECT member_id, {dbl(f'sum({signed_qty()})', 8)} AS final_holding
FROM trades WHERE ticker = '{BTC}' GROUP BY member_id"""


def members_sold_below(spark: SparkSession, data_dir: str, limit: int = SOLD_BELOW) -> DataFrame:
    """Member ids whose total BTC sold is under ``limit``, most sold first."""
    t = read_trades(spark, data_dir).where((F.col("ticker") == BTC) & is_side("txn_type", SELL))
    return (t.groupBy("member_id").agg(F.sum("quantity").alias("q"))
            .where(F.col("q") < limit)
            .select("member_id", F.col("q").cast("double").alias("qty_sold"))
            .orderBy(F.col("qty_sold").desc()))


MEMBERS_SOLD_BELOW_SQL = f"""
SELECT member_id, {dbl(f'sum({qty()})', 8)} AS qty_sold
FROM trades WHERE ticker = '{BTC}' AND txn_type = 'SELL'
GROUP BY member_id HAVING sum(quantity) < {SOLD_BELOW}"""


def buy_sell_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id, rounded bought / sold over all tickers, highest first."""
    r = A.buy_sell_ratio(read_trades(spark, data_dir), ["member_id"])
    return r.select("member_id", "buy_to_sell").orderBy(F.col("buy_to_sell").desc_nulls_last())


BUY_SELL_RATIO_SQL = f"""
SELECT member_id,
       {ratio2(f"sum(CASE WHEN txn_type = 'BUY' THEN {qty()} ELSE 0 END)", 8,
               f"sum(CASE WHEN txn_type = 'SELL' THEN {qty()} ELSE 0 END)", 8)} AS buy_to_sell
FROM trades GROUP BY member_id"""


def buy_sell_ratio_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and ticker: bought, sold and their rounded ratio."""
    r = A.buy_sell_ratio(read_trades(spark, data_dir), ["member_id", "ticker"])
    return r.select("member_id", "ticker", "bought", "sold",
                    F.col("buy_to_sell_nonnull").alias("buy_to_sell"))


BUY_SELL_RATIO_BY_TICKER_SQL = f"""
WITH s AS (
    SELECT member_id, ticker,
           coalesce(sum(CASE WHEN txn_type = 'BUY' THEN {qty()} END), 0) AS b,
           coalesce(sum(CASE WHEN txn_type = 'SELL' THEN {qty()} END), 0) AS s
    FROM trades GROUP BY member_id, ticker)
SELECT member_id, ticker, {dbl('b', 8)} AS bought, {dbl('s', 8)} AS sold,
       {ratio2('b', 8, 's', 8)} AS buy_to_sell
FROM s"""


def peak_sell_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member id's month(s) with the largest ETH quantity sold, ties kept."""
    t = read_trades(spark, data_dir)
    out = A.peak_months(t, ["member_id"], where=(F.col("ticker") == ETH) & is_side("txn_type", SELL),
                        qty_name="qty_sold")
    return out.orderBy(F.col("qty_sold").desc_nulls_first())


def _peak_sql(keys: str, where: str, qty_name: str) -> str:
    return f"""
WITH m AS (
    SELECT {keys}, date_trunc('month', txn_date)::DATE AS txn_month, sum({qty()}) AS q
    FROM trades {where} GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY q DESC NULLS FIRST) AS rk FROM m)
SELECT {keys}, txn_month, {dbl('q', 8)} AS {qty_name} FROM r WHERE rk = 1"""


PEAK_SELL_MONTH_SQL = _peak_sql("member_id", f"WHERE ticker = '{ETH}' AND txn_type = 'SELL'",
                                "qty_sold")


def peak_trade_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every member, ticker and exact side, the month(s) with the largest quantity."""
    t = read_trades(spark, data_dir)
    return A.peak_months(t, ["member_id", "ticker", "txn_type"],
                         where=F.col("txn_type").isin("BUY", "SELL"))


PEAK_TRADE_MONTH_SQL = _peak_sql("member_id, ticker, txn_type",
                                 "WHERE txn_type IN ('BUY', 'SELL')", "qty")


# --------------------------------------------------------------------------
# Hygiene
# --------------------------------------------------------------------------

def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, key coverage, distinct keys and date range of all three tables."""
    led = load_ledger(spark, data_dir)
    return P.ledger_profile(led.members, led.prices, led.trades)


LEDGER_PROFILE_SQL = """
SELECT 'members' AS table_name, count(*) AS total_rows, count(member_id) AS key_non_null,
       count(DISTINCT member_id) AS key_distinct, NULL::DATE AS first_date, NULL::DATE AS last_date
FROM members
UNION ALL
SELECT 'prices', count(*), count(*) FILTER (WHERE ticker IS NOT NULL AND market_date IS NOT NULL),
       count(DISTINCT (ticker, market_date)) FILTER (WHERE ticker IS NOT NULL AND market_date IS NOT NULL),
       min(market_date), max(market_date)
FROM prices
UNION ALL
SELECT 'trades', count(*), count(txn_id), count(DISTINCT txn_id), min(txn_date), max(txn_date)
FROM trades"""


def duplicate_txn_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids in several rows, with distinct versions and arrival range."""
    return Q.duplicate_txn_ids(read_trades(spark, data_dir))


DUPLICATE_TXN_IDS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM trades WHERE txn_id IS NOT NULL GROUP BY ALL)
SELECT txn_id, sum(n)::BIGINT AS copies, count(*) AS versions,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM v GROUP BY txn_id HAVING sum(n) >= 2"""


def trades_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received row per trade id (ties settled by the other columns)."""
    return Q.latest_versions(read_trades(spark, data_dir))


TRADES_LATEST_VERSION_SQL = """
SELECT txn_id, member_id, ticker, txn_date, txn_type, quantity, percentage_fee, txn_time, recorded_at
FROM trades WHERE txn_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY recorded_at DESC NULLS LAST,
    member_id DESC NULLS LAST, ticker DESC NULLS LAST, txn_date DESC NULLS LAST,
    txn_type DESC NULLS LAST, quantity DESC NULLS LAST, percentage_fee DESC NULLS LAST,
    txn_time DESC NULLS LAST) = 1"""


def trade_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per traded ticker: trades without a same-day price, against its price range."""
    led = load_ledger(spark, data_dir)
    return Q.trade_price_coverage(led.trades, led.prices)


TRADE_PRICE_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT ticker, market_date FROM prices),
t AS (SELECT t.ticker, t.txn_date, d.market_date IS NULL AS unpriced
      FROM trades t LEFT JOIN d ON t.ticker = d.ticker AND t.txn_date = d.market_date),
r AS (SELECT ticker, min(market_date) AS f, max(market_date) AS l FROM prices GROUP BY ticker)
SELECT t.ticker, count(*) AS trade_rows, count(*) FILTER (WHERE unpriced) AS unpriced_rows,
       min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date,
       any_value(r.f) AS price_first_date, any_value(r.l) AS price_last_date
FROM t LEFT JOIN r ON t.ticker = r.ticker GROUP BY t.ticker"""


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade failing a check, with the sorted codes of the failed checks."""
    led = load_ledger(spark, data_dir)
    _, held = Q.split_quarantine(Q.quarantine_checks(led.trades, led.members, led.prices))
    return held


TRADE_QUARANTINE_SQL = """
WITH k AS (SELECT DISTINCT member_id FROM members),
d AS (SELECT DISTINCT ticker, market_date FROM prices),
c AS (
    SELECT t.txn_id, t.member_id, t.ticker, t.txn_date, t.recorded_at,
           list_filter([
             CASE WHEN t.percentage_fee IS NULL OR t.percentage_fee < 0 OR t.percentage_fee > 100
                  THEN 'bad_fee' END,
             CASE WHEN t.quantity IS NULL OR t.quantity <= 0 THEN 'bad_quantity' END,
             CASE WHEN t.txn_type IS NULL OR t.txn_type NOT IN ('BUY', 'SELL') THEN 'bad_side' END,
             CASE WHEN t.txn_id IS NULL THEN 'null_id' END,
             CASE WHEN t.txn_time IS NULL THEN 'null_time' END,
             CASE WHEN k.member_id IS NULL THEN 'unknown_member' END,
             CASE WHEN d.market_date IS NULL THEN 'unpriced' END], lambda x: x IS NOT NULL) AS reasons
    FROM trades t
    LEFT JOIN k ON t.member_id = k.member_id
    LEFT JOIN d ON t.ticker = d.ticker AND t.txn_date = d.market_date)
SELECT * FROM c WHERE len(reasons) > 0"""


# --------------------------------------------------------------------------
# Approximate statistics (no fixed output; checked against exact values)
# --------------------------------------------------------------------------

def approx_distinct_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members per ticker and month."""
    return X.distinct_traders(read_trades(spark, data_dir))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of quantity per ticker and side."""
    return X.trade_size_quantiles(read_trades(spark, data_dir))


def approx_heavy_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members with at least 1% of a ticker's trade rows, with their share."""
    return X.heavy_traders(read_trades(spark, data_dir))


def member_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id: days with a trade and the longest run of consecutive such days."""
    return A.activity_streaks(read_trades(spark, data_dir))


MEMBER_ACTIVITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT member_id, txn_date FROM trades WHERE txn_date IS NOT NULL),
i AS (SELECT member_id, txn_date,
             txn_date - (row_number() OVER (PARTITION BY member_id ORDER BY txn_date))::INTEGER AS island
      FROM d),
r AS (SELECT member_id, island, count(*) AS length, min(txn_date) AS s, max(txn_date) AS e
      FROM i GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY length DESC, s) AS rn,
             sum(length) OVER (PARTITION BY member_id) AS active_days FROM r)
SELECT member_id, active_days::BIGINT AS active_days, length AS longest_streak,
       s AS streak_start, e AS streak_end
FROM b WHERE rn = 1"""


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the members who began trading in one month, how many still trade in each later month."""
    led = load_ledger(spark, data_dir)
    return A.cohort_retention(led.trades, led.members)


def holdings_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far misspelt text, superseded versions and resent rows distort each reported holding."""
    return Q.holdings_restatement(read_trades(spark, data_dir))


def trades_at_last_price(spark: SparkSession, data_dir: str, most_days: int = 7) -> DataFrame:
    """Every trade with the ticker's last known price, at most ``most_days`` days old, and its value at that price."""
    led = load_ledger(spark, data_dir)
    known = M.last_known_prices(led.prices, most_days).withColumnRenamed("day", "txn_date")
    value = r2_exact(trade_value(F.col("quantity"), F.col("price")))
    return (led.trades.join(bounded_broadcast(known), ["ticker", "txn_date"], "left")
            .select(*led.trades.columns, "price_date", "price", value.alias("value")))


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members in five groups by how they trade: how often, how much of it buying, and how much in one ticker."""
    led = load_ledger(spark, data_dir)
    return risk.segments(risk.trading_habits(led.trades, led.members)).select(
        "member_id", "trade_count", "buy_share", "top_ticker_share", "segment")
