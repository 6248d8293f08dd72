"""Positions, yearly flows, running holdings, valuations, shares and ranks.

Every operator aggregates trades per ``member_id`` before it joins members,
so the member join never shuffles raw trades and a very active account adds
rows to one partial aggregate, not to one join task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import bounded_broadcast, spread
from ..functions.ledger import BUY, SELL, as_date, is_side, signed_qty, through_year
from ..functions.money import position_value, r2, ratio2, trade_value
from .market import one_year_end_price, year_end_prices
from ..sources.sinks import cut_lineage
from .cost_basis import known_priced_trades
from .quality import TRADE_COLUMNS
from .ranking import group_rank


def net_positions(trades: DataFrame, by: list[str]) -> DataFrame:
    """Exact sum of signed quantities per ``by``: +q for ``BUY``, -q otherwise."""
    return trades.groupBy(*by).agg(F.sum(signed_qty()).alias("net_qty"))


def net_positions_by_member_attr(trades: DataFrame, members: DataFrame, attrs: list[str],
                                 extra: list[str] = ()) -> DataFrame:
    """Net positions per member attributes (name, region) and ``extra`` trade keys.

    Aggregates per ``member_id`` first, joins members (dropping unknown ids),
    then re-adds per ``attrs``; null attributes form their own group.
    """
    per_member = net_positions(trades, ["member_id", *extra])
    people = members.select("member_id", *attrs)
    return (per_member.join(people, "member_id")
            .groupBy(*attrs, *extra).agg(F.sum("net_qty").alias("net_qty")))


def yearly_flows(trades: DataFrame, members: DataFrame, prices: DataFrame,
                 through: int = 2020) -> DataFrame:
    """Net quantity per name, region, year and ticker through ``through``,
    with that year's closing price.

    Groups without a year-end price drop out; two year-end prices give two
    rows.  ``adjusted_qty`` and ``price`` stay exact decimals.
    """
    recent = trades.where(through_year("txn_date", through))
    flows = net_positions_by_member_attr(
        recent.withColumn("txn_year", F.year("txn_date")), members,
        ["first_name", "region"], ["txn_year", "ticker"])
    closes = bounded_broadcast(year_end_prices(prices).withColumnRenamed("market_year", "txn_year"),
                               basis=prices)
    return (flows.join(closes, ["ticker", "txn_year"])
            .select("first_name", "region", "txn_year", "ticker",
                    F.col("net_qty").alias("adjusted_qty"), "price"))


def cumulative_holdings(flows: DataFrame) -> DataFrame:
    """Running sum of ``adjusted_qty`` per name and ticker in year order.

    Region is ignored for the running total; rows tied on year (several
    regions or year-end prices) run in region, then price order.  Partitions hold one name's rows for one ticker -- a few years'
    worth -- since flows are already aggregated per name.
    """
    w = (Window.partitionBy("first_name", "ticker")
         .orderBy("txn_year", F.col("region").asc_nulls_first(), F.col("price").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flows.select("first_name", "region", "txn_year", "ticker",
                        F.col("adjusted_qty").alias("quantity"),
                        F.sum("adjusted_qty").over(w).alias("cummulative_qty"))


def flows_valued(flows: DataFrame, prices: DataFrame, year: int) -> DataFrame:
    """Flows of ``year`` and earlier, each joined to every ``year`` close of its ticker."""
    closes = (year_end_prices(prices).where(F.col("market_year") == year)
              .select("ticker", F.col("price").alias("close")))
    return (flows.where(F.col("txn_year") <= year)
            .join(bounded_broadcast(closes, basis=prices), "ticker")
            .withColumn("value", position_value(F.col("adjusted_qty"), F.col("close"))))


def portfolio_value(valued: DataFrame, by: list[str]) -> DataFrame:
    """Exact sum of ``value`` per ``by``."""
    return valued.groupBy(*by).agg(F.sum("value").alias("value"))


def contribution(values: DataFrame, within: list[str]) -> DataFrame:
    """Adds ``group_value`` (sum over ``within``) and ``contribution`` = 100 v / V.

    Group totals come from an aggregate joined back, not a window, so a large
    group is summed in parallel.  ``values`` (already aggregated) is
    checkpointed once to the shared folder so both uses read it instead of
    recomputing its whole pipeline.  Rows with a null group key drop out, as
    a join on that key would.
    """
    values = cut_lineage(values.sparkSession, values)
    totals = values.groupBy(*within).agg(F.sum("value").alias("group_value"))
    return (values.join(bounded_broadcast(totals), within)
            .withColumn("contribution", ratio2("value", "group_value", factor=100)))


def rank_matrix(flows: DataFrame, regions: list[str], tickers: list[str],
                years: list[int]) -> DataFrame:
    """Per name and region: rank of each yearly flow within region, year and ticker.

    rank = 1 + number of rows with a larger flow (a null flow counts as
    largest).  One column per ticker and year, summing a name's ranks there, 0
    when it has none; a name whose flows are all in other tickers or years
    still gets a row of zeros.  Ranks come from ``group_rank``, so a region
    with very many names is ranked in parallel rather than in one task.
    """
    picked = flows.where(F.col("region").isin(regions))
    shown = picked.where(F.col("ticker").isin(tickers) & F.col("txn_year").isin(years))
    columns = ["region", "first_name", "txn_year", "ticker", "rank"]
    ranked = group_rank(shown, ["region", "txn_year", "ticker"], "adjusted_qty").select(*columns).unionByName(
        picked.select("region", "first_name").distinct().select(
            "*", F.lit(None).alias("txn_year"), F.lit(None).alias("ticker"), F.lit(0).alias("rank")))
    cols = []
    for t in tickers:
        for y in years:
            hit = (F.col("ticker") == t) & (F.col("txn_year") == y)
            cols.append(F.sum(F.when(hit, F.col("rank")).otherwise(0)).cast("long")
                        .alias(f"{t.lower()}{y}"))
    return ranked.groupBy("region", "first_name").agg(*cols)


def holdings_as_of(trades: DataFrame, members: DataFrame, prices: DataFrame,
                   day: dt.date | str) -> DataFrame:
    """Net holding per known member and ticker from trades up to ``day``, valued that day."""
    day = as_date(day)
    held = net_positions(trades.where(F.col("txn_date") <= F.lit(day)), ["member_id", "ticker"])
    known = held.join(members.select("member_id"), "member_id", "left_semi")
    order = F.coalesce(F.col("price"), F.lit(-1).cast("decimal(18,2)"))
    quote = (prices.where(F.col("market_date") == F.lit(day))
             .groupBy("ticker").agg(F.max_by("price", order).alias("price")))
    return (known.join(bounded_broadcast(quote, basis=prices), "ticker", "left")
            .select("member_id", "ticker", r2(F.col("net_qty")).alias("holding"),
                    F.col("price").cast("double").alias("price"),
                    r2(position_value(F.col("net_qty"), F.col("price"))).alias("value")))


def year_end_holdings(trades: DataFrame, members: DataFrame, prices: DataFrame,
                      years: list[int]) -> DataFrame:
    """Holding per known member, ticker and year end, carried through quiet years.

    Each yearly net flow is fanned out to its own and every later year of
    ``years`` (a bounded ``explode``, not a join), then re-added; the year's
    closing price values it.
    """
    first, last = min(years), max(years)
    per_year = net_positions(
        trades.where(through_year("txn_date", last)).withColumn(
            "y", F.greatest(F.year("txn_date"), F.lit(first))),
        ["member_id", "ticker", "y"])
    carried = (per_year.withColumn("year", F.explode(F.sequence(F.col("y"), F.lit(last))))
               .groupBy("member_id", "ticker", "year").agg(F.sum("net_qty").alias("holding")))
    known = carried.join(members.select("member_id"), "member_id", "left_semi")
    closes = bounded_broadcast(one_year_end_price(year_end_prices(prices))
                               .withColumnRenamed("market_year", "year"), basis=prices)
    return (known.where(F.col("year").isin(years)).join(closes, ["ticker", "year"])
            .select("member_id", "ticker", F.col("year").cast("int").alias("year"),
                    F.col("holding").cast("double").alias("holding"),
                    F.col("price").cast("double").alias("year_end_price"),
                    r2(position_value(F.col("holding"), F.col("price"))).alias("value")))


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Per ticker and month: the last market day of the month and its highest price."""
    last = F.max(F.struct(F.col("market_date"), F.col("price")))
    return (prices.where(F.col("market_date").isNotNull())
            .groupBy("ticker", F.trunc("market_date", "month").alias("month"))
            .agg(last.alias("l"))
            .select("ticker", "month", F.col("l.market_date").alias("price_date"),
                    F.col("l.price").alias("price")))


def monthly_holdings(trades: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Holding per known member, ticker and month end, carried through quiet months.

    Months run from the member's first trade month in the ticker to the
    ticker's last month with a price; a month without any price row has no
    row.  Monthly net flows get a running total (a window over one member's
    and ticker's months, never over raw trades), and each total is carried
    forward to the month before the next flow with a bounded ``explode``.
    """
    flows = (net_positions(trades.withColumn("month", F.trunc("txn_date", "month")),
                           ["member_id", "ticker", "month"])
             .join(members.select("member_id"), "member_id", "left_semi"))
    closes = month_end_prices(prices)
    last_month = closes.groupBy("ticker").agg(F.max("month").alias("last_month"))
    w = Window.partitionBy("member_id", "ticker").orderBy("month")
    running = flows.select(
        "member_id", "ticker", "month",
        F.sum("net_qty").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("holding"),
        F.lead("month").over(w).alias("next_month"))
    spans = running.join(bounded_broadcast(last_month, basis=prices), "ticker")
    until = F.least(F.coalesce(F.add_months("next_month", -1), F.col("last_month")),
                    F.col("last_month"))
    carried = (spans.where(F.col("month") <= F.col("last_month"))
               .select("member_id", "ticker", "holding",
                       F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH")))
                       .alias("month")))
    return (carried.join(bounded_broadcast(closes, basis=prices), ["ticker", "month"])
            .select("member_id", "ticker", "month", "price_date",
                    F.col("holding").cast("double").alias("holding"),
                    F.col("price").cast("double").alias("month_end_price"),
                    r2(position_value(F.col("holding"), F.col("price"))).alias("value")))


def holdings_known_at(trades: DataFrame) -> DataFrame:
    """(report_date, member_id, ticker, holding): holdings at each month end as the ledger knew them then.

    A row counts from the first report after its arrival.  A later version of
    its ``txn_id`` ends that from the first report after the version's own
    arrival, so reports once made never change.  Only changes are added up;
    months without any repeat the last holding.
    """
    report = lambda at: F.add_months(F.trunc(at, "month"), 1)
    rows = trades.select(*TRADE_COLUMNS).distinct()
    arrivals = Window.partitionBy("txn_id").orderBy("recorded_at")
    versions = Window.partitionBy("txn_id").orderBy("version").rangeBetween(1, 1)
    keyed = (rows.where("txn_id is not null").withColumn("version", F.dense_rank().over(arrivals))
             .withColumn("replaced_at", F.min("recorded_at").over(versions)).drop("version"))
    alone = rows.where("txn_id is null").withColumn("replaced_at", F.lit(None).cast("timestamp_ntz"))
    units = F.coalesce(signed_qty(), F.lit(0)).cast("decimal(28,8)")
    event = lambda at, sign: F.struct(report(at).alias("report_date"), (sign * units).cast("decimal(28,8)").alias("units"), F.lit(sign).alias("rows"))
    changes = (keyed.union(alone).select("member_id", "ticker", F.explode(F.array(event("recorded_at", 1), event("replaced_at", -1))).alias("e"))
               .where("e.report_date is not null").groupBy("member_id", "ticker", "e.report_date")
               .agg(F.sum("e.units").alias("units"), F.sum("e.rows").alias("rows")))
    order = Window.partitionBy("member_id", "ticker").orderBy("report_date")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reports = trades.select(report("recorded_at").alias("report_date")).distinct()
    last = F.lit(reports.agg(F.max("report_date")).first()[0])
    until = F.coalesce(F.add_months("next_date", -1), last)
    return (changes.select("member_id", "ticker", "report_date", F.lead("report_date").over(order).alias("next_date"),
                           F.sum("units").over(upto).alias("holding"), F.sum("rows").over(upto).alias("rows"))
            .where("rows > 0").select(F.explode(F.sequence("report_date", until, F.expr("interval 1 month"))).alias("report_date"),
                                      "member_id", "ticker", F.col("holding").cast("double").alias("holding"))
            .join(F.broadcast(reports), "report_date", "left_semi"))


def traded_value_subtotals(trades: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Traded value by region, ticker and year with every subtotal; the ``*_total`` columns tell totals from null values.

    Trades are first added up per member, so that subtotals count members and not trades.  A member's
    sums stay in one task for all levels, and only the totals of each task are moved.
    """
    value = trade_value(F.col("quantity"), F.col("close"))
    sums = (known_priced_trades(trades, members, prices).groupBy("member_id", "ticker", F.year("txn_date").alias("year"))
            .agg(F.count("*").alias("trades"), *[F.sum(F.when(is_side("txn_type", side), value)).cast("decimal(36,10)").alias(side) for side in (BUY, SELL)]))
    level = ["region", "ticker", "year"]
    levels = F.array(*[F.struct(*[F.when(F.lit(not number >> i & 1), F.col(c)).alias(c) for i, c in enumerate(level)],
                                *[F.lit(number >> i & 1).alias(f"{c}_total") for i, c in enumerate(level)]) for number in range(8)])
    per_member = (spread(sums, "member_id").join(members.select("member_id", "region"), "member_id")
                  .select("member_id", "trades", BUY, SELL, F.explode(levels).alias("level")).select("member_id", "trades", BUY, SELL, "level.*")
                  .groupBy("member_id", *level, *[f"{c}_total" for c in level])
                  .agg(F.sum("trades").alias("trades"), *[F.sum(side).alias(side) for side in (BUY, SELL)]))
    totals = [f"{c}_total" for c in level]
    return per_member.groupBy(*level, *totals).agg(
        F.sum("trades").alias("trade_count"), F.count("*").alias("traders"),
        *[r2(F.coalesce(F.sum(side), F.lit(0))).alias(name) for side, name in ((BUY, "bought_value"), (SELL, "sold_value"))]
    ).select(*level, *[(F.col(c) == 1).alias(c) for c in totals], "trade_count", "traders", "bought_value", "sold_value")
