"""Strategy returns and trader scorecards.

Plans are shaped for a skewed ledger (one account may hold a large share of
all trades):

* trades meet prices through a broadcast of the fixed-size price table,
  checked for size first, so the scan, the join and a partial aggregation run
  in one stage and raw trades are never shuffled;
* aggregates are taken per ``member_id`` first and joined to ``members`` only
  afterwards, so the member join shuffles one row per member and ticker;
* "earliest trade" is found by two aggregations (per execution time, then
  ``min_by`` per member and ticker), not by a window partitioned by member,
  which would put a hot account in a single task.

Sums are exact decimals; every published figure is rounded once, half away
from zero, from those sums.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast
from ..functions.ledger import BUY, SELL, as_date, is_side, signed_qty
from ..functions.money import (
    QTY,
    at_price,
    fee_without_quantity,
    position_value,
    ratio2,
    repeat,
    trade_fee,
    trade_value,
)
from .market import day_price_totals, snapshot_counts, snapshot_one_price

END_DAY = dt.date(2021, 8, 29)
START_DAY = dt.date(2017, 1, 1)

SCORECARD_METRICS = [
    "theoretical_profitability", "actual_profitability", "final_holdings", "portfolio_value",
    "investment", "revenue", "purchase_qty", "sales_qty", "purchase_count", "sales_count",
    "purchase_fee", "sales_fee", "avg_buying", "avg_selling", "avg_buying_fee", "avg_selling_fee",
]

_SIDES = {"buy": BUY, "sell": SELL}


# --------------------------------------------------------------------------
# Priced trades
# --------------------------------------------------------------------------

def members_named(members: DataFrame, name: str) -> DataFrame:
    """Members whose first_name equals ``name`` exactly."""
    return members.where(F.col("first_name") == name).select("member_id", "first_name", "region")


def attach_members(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Inner join trades to a member selection, broadcasting it when small."""
    return trades.join(bounded_broadcast(members), "member_id")


def priced_trades(trades: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Trades of the given members at every same-day price row of their ticker.

    Trades without a price on their day drop out; repeated trade or price rows
    give repeated rows.
    """
    day_prices = bounded_broadcast(
        prices.select("ticker", F.col("market_date").alias("txn_date"), "price"), basis=prices)
    return (attach_members(trades, members)
            .join(day_prices, ["ticker", "txn_date"])
            .select("first_name", "txn_date", "ticker", "txn_type", "quantity",
                    "percentage_fee", "price"))


# --------------------------------------------------------------------------
# Side totals, the additive core of every scorecard
# --------------------------------------------------------------------------

# Columns of a side-sums table: pair counts, quantity, value and fee per exact
# side, all priced pairs, and the net position over every trade.
SIDE_SUM_COLUMNS = ["priced_rows"] + [
    f"{label}_{m}" for label in _SIDES for m in ("rows", "qty", "value", "fee")] + ["net_qty"]


def _side_label() -> Column:
    """``buy`` or ``sell`` for an exact side, ``other`` for anything else (null included)."""
    return (F.when(is_side("txn_type", BUY), F.lit("buy"))
            .when(is_side("txn_type", SELL), F.lit("sell")).otherwise(F.lit("other")))


def pivot_sides(per_side: DataFrame, keys: list[str]) -> DataFrame:
    """Side totals as columns from at most three rows per key (buy, sell, other)."""
    aggs = [F.sum("rows").alias("priced_rows")]
    for label in _SIDES:
        hit = F.col("side") == label
        aggs += [F.sum(F.when(hit, F.col("rows")).otherwise(0)).alias(f"{label}_rows")]
        aggs += [F.max(F.when(hit, F.col(m))).alias(f"{label}_{m}") for m in ("qty", "value", "fee")]
    net = F.when(F.col("side") == "buy", F.col("once")).otherwise(-F.col("once"))
    return per_side.groupBy(*keys).agg(*aggs, F.sum(net).alias("net_qty"))


def ledger_side_rows(trades: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and side (buy, sell, other): exact totals over priced pairs.

    Side totals cover every (trade, same-day price row) pair, as an inner join
    to the price table would; ``once`` adds each trade's quantity once, priced
    or not.  One scan: trades left-join a broadcast of per-day price totals,
    and five plain sums per row are taken; ``pivot_sides`` turns the (at most
    three) side rows of a key into columns.
    """
    days = bounded_broadcast(
        day_price_totals(prices).withColumnRenamed("market_date", "txn_date"), basis=prices)
    rows = trades.join(days, ["ticker", "txn_date"], "left")
    q = F.col("quantity").cast(QTY)
    value = trade_value(q, F.col("day_price"))
    return rows.groupBy(*keys, _side_label().alias("side")).agg(
        F.sum(F.coalesce(F.col("day_rows"), F.lit(0))).alias("rows"),
        F.sum(F.when(F.col("day_rows") == 1, q).otherwise(repeat(q, F.col("day_rows"))))
        .alias("qty"),
        F.sum(value).alias("value"),
        F.sum(value * F.col("percentage_fee").cast("decimal(5,2)") * F.lit(Decimal("0.01")))
        .alias("fee"),
        F.sum(q).alias("once"))


def ledger_side_sums(trades: DataFrame, prices: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: side totals over priced pairs as columns, and the net position."""
    return pivot_sides(ledger_side_rows(trades, prices, keys), keys)


def priced_side_sums(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Side totals and net position over already priced rows (one pair per row)."""
    q = F.col("quantity").cast(QTY)
    value = trade_value(q, F.col("price"))
    per_side = priced.groupBy(*keys, _side_label().alias("side")).agg(
        F.count("*").alias("rows"), F.sum(q).alias("qty"), F.sum(value).alias("value"),
        F.sum(trade_fee(q, F.col("price"), F.col("percentage_fee"))).alias("fee"),
        F.sum(q).alias("once"))
    return pivot_sides(per_side, keys)


def regroup_side_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Re-add side totals to coarser ``keys``; all of them are plain sums."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SIDE_SUM_COLUMNS])


# --------------------------------------------------------------------------
# Scorecard metrics
# --------------------------------------------------------------------------

def _side_total(x: Column, label: str) -> Column:
    """A rounded side total, 0 when the side is missing.

    It stays null only when the side is the group's only priced side and all
    its quantities are null, as summing the per-side rows would give.
    """
    rounded = F.round(x, 2)
    others = F.col("priced_rows") - F.col(f"{label}_rows")
    return F.when((F.col(f"{label}_rows") > 0) & (others == 0), rounded).otherwise(
        F.coalesce(rounded, F.lit(0)))


def scorecard_metrics(sums: DataFrame, end_price: DataFrame, keys: list[str],
                      prices: DataFrame | None = None) -> DataFrame:
    """The sixteen scorecard measures per ``keys`` from side sums.

    ``end_price`` has ``ticker, price, price_rows`` (one row per ticker); the
    net position counts once per identical end-day price row.  Groups need a
    priced pair and an end-day price.  ``prices``, when given, is the table
    ``end_price`` was taken from and bounds its size.
    """
    joined = (sums.where(F.col("priced_rows") > 0)
              .join(bounded_broadcast(end_price, basis=prices), "ticker"))
    held = repeat(F.col("net_qty"), F.col("price_rows"))
    staged = joined.select(
        *keys,
        F.col("buy_rows").cast("long").alias("purchase_count"),
        F.col("sell_rows").cast("long").alias("sales_count"),
        _side_total(F.col("buy_qty"), "buy").alias("purchase_qty"),
        _side_total(F.col("sell_qty"), "sell").alias("sales_qty"),
        _side_total(F.col("buy_value"), "buy").alias("investment"),
        _side_total(F.col("sell_value"), "sell").alias("revenue"),
        _side_total(F.col("buy_fee"), "buy").alias("purchase_fee"),
        _side_total(F.col("sell_fee"), "sell").alias("sales_fee"),
        F.round(held, 2).alias("final_holdings"),
        F.round(position_value(held, F.col("price")), 2).alias("portfolio_value"),
    )
    out = staged.select(
        *keys,
        ratio2("portfolio_value - purchase_fee", "investment").alias("theoretical_profitability"),
        ratio2("portfolio_value + revenue - sales_fee - purchase_fee", "investment")
        .alias("actual_profitability"),
        *[F.col(c).cast("double").alias(c) for c in (
            "final_holdings", "portfolio_value", "investment", "revenue", "purchase_qty",
            "sales_qty")],
        "purchase_count", "sales_count",
        F.col("purchase_fee").cast("double").alias("purchase_fee"),
        F.col("sales_fee").cast("double").alias("sales_fee"),
        ratio2("investment", "purchase_qty").alias("avg_buying"),
        ratio2("revenue", "sales_qty").alias("avg_selling"),
        ratio2("purchase_fee", "purchase_count").alias("avg_buying_fee"),
        ratio2("sales_fee", "sales_qty").alias("avg_selling_fee"),
    )
    return out


def all_member_scorecards(trades: DataFrame, members: DataFrame, prices: DataFrame,
                          end_day: dt.date | str = END_DAY, by: str = "first_name") -> DataFrame:
    """Scorecard of every member name (``by="first_name"``) or id (``"member_id"``).

    By name, namesakes merge and each result row repeats for every member with
    that name, carrying the member's region.  By id, each row appears once with
    the member's own name and region.
    """
    per_member = ledger_side_sums(trades, prices, ["member_id", "ticker"])
    end_price = snapshot_one_price(prices, end_day)
    people = members.select("member_id", "first_name", "region")
    if by == "member_id":
        keys = ["member_id", "first_name", "region", "ticker"]
        sums = per_member.join(people, "member_id")
        return scorecard_metrics(sums, end_price, keys, prices).select(*keys, *SCORECARD_METRICS)
    named = per_member.join(people.select("member_id", "first_name"), "member_id")
    sums = regroup_side_sums(named, ["first_name", "ticker"])
    cards = scorecard_metrics(sums, end_price, ["first_name", "ticker"], prices)
    return (cards.join(people.select("first_name", "region"), "first_name")
            .select("first_name", "region", "ticker", *SCORECARD_METRICS))


def trader_scorecard(priced: DataFrame, prices: DataFrame,
                     end_day: dt.date | str = END_DAY) -> DataFrame:
    """One trader's scorecard per ticker from its priced trades only.

    The net position also counts priced trades only, so a trade on a day
    without a price changes neither side totals nor holdings.
    """
    sums = priced_side_sums(priced, ["first_name", "ticker"])
    return scorecard_metrics(sums, snapshot_one_price(prices, end_day), ["first_name", "ticker"],
                             prices)


def side_summary(priced: DataFrame, keys: list[str]) -> DataFrame:
    """Count, quantity, value, fee and value per unit per ``keys`` of priced rows."""
    q = F.col("quantity").cast(QTY)
    value = trade_value(q, F.col("price"))
    sums = priced.groupBy(*keys).agg(
        F.count("*").alias("_count"), F.sum(q).alias("q"), F.sum(value).alias("v"),
        F.sum(trade_fee(q, F.col("price"), F.col("percentage_fee"))).alias("f"))
    return sums.select(
        *keys, "_count",
        F.round("q", 2).cast("double").alias("_qty"),
        F.round("v", 2).cast("double").alias("_value"),
        F.round("f", 2).cast("double").alias("fee"),
        ratio2("v", "q").alias("dollar_per_unit"))


def final_value(priced: DataFrame, prices: DataFrame, end_day: dt.date | str = END_DAY) -> DataFrame:
    """Net priced position per ticker, valued at each distinct end-day price."""
    per_ticker = priced.groupBy("ticker").agg(F.sum(signed_qty()).alias("net_qty"))
    end = (prices.where(F.col("market_date") == F.lit(as_date(end_day)))
           .groupBy("ticker", "price").agg(F.count("*").alias("price_rows")))
    held = repeat(F.col("net_qty"), F.col("price_rows"))
    return (per_ticker.join(bounded_broadcast(end, basis=prices), "ticker")
            .select("ticker", F.round(held, 2).cast("double").alias("final_holdings"),
                    F.round(position_value(held, F.col("price")), 2).cast("double")
                    .alias("final_portfolio_value")))


# --------------------------------------------------------------------------
# Buy-and-hold and buy-only strategies
# --------------------------------------------------------------------------

def hold_strategy(trades: DataFrame, prices: DataFrame, key: str,
                  start_day: dt.date | str = START_DAY, end_day: dt.date | str = END_DAY) -> DataFrame:
    """Return of keeping each ``key``'s first trade per ticker from start to end.

    The kept trades of a ``key`` and ticker are those at its earliest
    ``txn_time`` (all of them when tied, whatever their side; a null time
    ranks last).  They are valued at every start-day and every end-day price
    row of their ticker; tickers lacking either day drop out.  Fees use the
    start price.

    No window and no join back to the ledger: quantities (and quantity x fee)
    are summed per key, ticker and execution time -- nearly unique, so no task
    is hot -- then ``min_by`` keeps the earliest time's sums per key and
    ticker.  Prices are constants per ticker, so they multiply in afterwards on
    one row per key and ticker.
    """
    start = snapshot_counts(prices, start_day).withColumnsRenamed(
        {"price_sum": "start_price", "price_rows": "start_rows"})
    end = snapshot_counts(prices, end_day).withColumnsRenamed(
        {"price_sum": "end_price", "price_rows": "end_rows"})
    both = bounded_broadcast(start.join(end, "ticker"), basis=prices)
    q = F.col("quantity").cast(QTY)
    eligible = trades.join(both.select("ticker"), "ticker", "left_semi")
    per_time = eligible.groupBy(key, "ticker", "txn_time").agg(
        F.sum(q).alias("q"), F.sum(q * F.col("percentage_fee").cast("decimal(5,2)")).alias("qf"))
    earliest = F.struct(F.col("txn_time").isNull(), F.col("txn_time"))
    first = per_time.groupBy(key, "ticker").agg(F.min_by(F.struct("q", "qf"), earliest).alias("k"))
    valued = first.join(both, "ticker").select(
        key,
        repeat(position_value(F.col("k.q"), F.col("start_price")), F.col("end_rows"), scale=10)
        .alias("initial"),
        # quantity x fee% x price, i.e. 100 x the fee, kept whole and exact
        repeat(at_price(F.col("k.qf").cast("decimal(22,10)"), F.col("start_price"), 10),
               F.col("end_rows"), scale=12).alias("fee100"),
        repeat(position_value(F.col("k.q"), F.col("end_price")), F.col("start_rows"), scale=10)
        .alias("final"))
    sums = valued.groupBy(key).agg(F.sum("initial").alias("i"), F.sum("fee100").alias("f100"),
                                   F.sum("final").alias("v"))
    fee = F.round("f100", 0).cast("decimal(36,0)") * F.lit(Decimal("0.01"))
    return sums.select(
        key,
        F.round("i", 2).cast("double").alias("initial_value"),
        fee.cast("double").alias("fee"),
        F.round("v", 2).cast("double").alias("final_value"),
        ratio2("v", "i").alias("profitability"))


def bull_strategy(trades: DataFrame, prices: DataFrame, key: str,
                  end_day: dt.date | str = END_DAY) -> DataFrame:
    """Return of keeping every purchase and ignoring sales, per ``key`` and ticker.

    Each exact ``BUY`` is valued at every same-day price row and every end-day
    price row of its ticker.  The fee deliberately leaves out quantity.
    """
    buys = trades.where(is_side("txn_type", BUY))
    days = bounded_broadcast(day_price_totals(prices).withColumnRenamed("market_date", "txn_date"),
                             basis=prices)
    end = snapshot_counts(prices, end_day).withColumnsRenamed(
        {"price_sum": "end_price", "price_rows": "end_rows"})
    rows = buys.join(days, ["ticker", "txn_date"]).join(bounded_broadcast(end, basis=prices), "ticker")
    q = F.col("quantity")
    pairs = F.col("day_rows") * F.col("end_rows")
    invest = repeat(trade_value(q, F.col("day_price")), F.col("end_rows"), scale=10)
    fee = repeat(fee_without_quantity(F.col("day_price"), F.col("percentage_fee")),
                 F.col("end_rows"), scale=6)
    final = repeat(trade_value(q, F.col("end_price")), F.col("day_rows"), scale=10)
    units = repeat(q, pairs)
    sums = rows.groupBy(key, "ticker").agg(
        F.sum(invest).alias("i"), F.sum(fee).alias("f"), F.sum(final).alias("v"),
        F.sum(units).alias("q"))
    return sums.select(
        key, "ticker",
        F.round("i", 2).cast("double").alias("investment"),
        F.round("f", 2).cast("double").alias("fee"),
        F.round("v", 2).cast("double").alias("final_value"),
        ratio2("v", "i").alias("profitability"),
        ratio2("i", "q").alias("cost_per_unit"))


def fees_by_member_attr(trades: DataFrame, members: DataFrame, prices: DataFrame,
                        attr: str) -> DataFrame:
    """Priced trade count, traded value and fees per member attribute and month.

    Exact ``BUY`` and ``SELL`` trades are priced by every same-day price row
    of their ticker (a broadcast of per-day totals); sums are taken per
    member and month first, then re-added per ``attr`` after the member join.
    ``fee_rate_pct`` is 100 x fees / value from the exact sums.
    """
    days = bounded_broadcast(
        day_price_totals(prices).withColumnRenamed("market_date", "txn_date"), basis=prices)
    sided = trades.where(F.col("txn_type").isin(BUY, SELL))
    rows = sided.join(days, ["ticker", "txn_date"])
    value = trade_value(F.col("quantity"), F.col("day_price"))
    weighted = value * F.col("percentage_fee").cast("decimal(5,2)")  # 100 x the fee, with 12 decimals
    per_member = rows.groupBy("member_id", F.trunc("txn_date", "month").alias("month")).agg(
        F.sum("day_rows").alias("n"), F.sum(value).alias("v"), F.sum(weighted).alias("w"),
        F.sum(weighted * F.lit(Decimal("0.01"))).alias("f"))
    named = per_member.join(members.select("member_id", attr), "member_id")
    sums = named.groupBy(attr, "month").agg(*[F.sum(c).alias(c) for c in ("n", "v", "w", "f")])
    return sums.select(attr, "month", F.col("n").cast("long").alias("priced_trades"),
                       F.round("v", 2).cast("double").alias("traded_value"),
                       F.round("f", 2).cast("double").alias("fees"),
                       ratio2("w", "v", operand="decimal(32,12)").alias("fee_rate_pct"))


def compare_strategies(held: DataFrame, bought: DataFrame, traded: DataFrame) -> DataFrame:
    """Return multiples per member from holding, buying only and actual trading, and the best of them.

    Takes the results of ``hold_strategy``, ``bull_strategy`` and
    ``all_member_scorecards`` by ``member_id`` and works on their published
    figures.  A member may be missing from any of them.
    """
    def total(sign_and_columns: dict[str, int]) -> Column:
        return sum(F.coalesce(F.sum(F.col(c).cast("decimal(24,2)")), F.lit(Decimal(0))) * sign
                   for c, sign in sign_and_columns.items())

    buys = bought.groupBy("member_id").agg(ratio2(total({"final_value": 1}), total({"investment": 1})).alias("buy_only"))
    gain = {"portfolio_value": 1, "revenue": 1, "sales_fee": -1, "purchase_fee": -1}
    active = traded.groupBy("member_id").agg(ratio2(total(gain), total({"investment": 1})).alias("active"))
    names = ["active", "buy_only", "hold"]
    best = F.array_max(F.array(*names))
    return (held.select("member_id", F.col("profitability").alias("hold")).join(buys, "member_id", "full")
            .join(active, "member_id", "full")
            .select("member_id", "hold", "buy_only", "active",
                    F.filter(F.array(*[F.when(F.col(n) == best, F.lit(n)) for n in names]), lambda n: n.isNotNull()).alias("best")))
