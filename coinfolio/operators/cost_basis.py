"""What members paid for the units they hold and sold.

Sales take units that were bought before.  Whatever a member sells beyond the
units held has no purchase to be matched with.  How many units are held depends
on all earlier trades, and one member may have a third of them, so trades are
sorted into ranges that cut across members: each range is added up by itself,
and the sums of earlier ranges of the same member and ticker complete it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.joins import bounded_broadcast
from ..functions.ledger import BUY, SELL, as_date
from ..functions.money import trade_value
from ..sources.sinks import new_work_dir
from .market import daily_close

KEYS = ["member_id", "ticker"]
# Sums below 1e22 units; narrower than decimal(38,8), so that they are added exactly.
_UNITS = "decimal(30,8)"
#: Rates of return are looked for between a loss of 99% and a gain of 10,000% a year.
LEAST_GROWTH, MOST_GROWTH = 0.01, 101.0
_HALVINGS = 60


def known_priced_trades(trades: DataFrame, members: DataFrame, prices: DataFrame) -> DataFrame:
    """Trades of known members with an exact side and the ``close`` of their ticker and day; repeats stay."""
    closes = daily_close(prices).withColumnRenamed("market_date", "txn_date")
    return (trades.where(F.col("txn_type").isin(BUY, SELL)).join(bounded_broadcast(closes, basis=prices), ["ticker", "txn_date"])
            .join(members.select("member_id"), "member_id", "left_semi"))


def _as_units(values: np.ndarray, where: np.ndarray | None = None) -> pa.Array:
    """Whole numbers of the smallest unit as decimals, null but ``where`` given."""
    if values.dtype == object:
        halves = [(values & (2**64 - 1)).astype("uint64").view("int64"), (values >> 64).astype("int64")]
    else:
        halves = [values, values >> 63]
    units = pa.Array.from_buffers(pa.decimal128(30, 8), len(values), [None, pa.py_buffer(np.column_stack(halves).tobytes())])
    return units if where is None else pc.if_else(pa.array(where), units, pa.scalar(None, units.type))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The units held after each trade of a sorted range and those ``sold``, as if none were held before the range.

    ``low`` is how far the sum of the trades so far has fallen below nothing: so many units were sold without a
    purchase in the range.  It is given where units from earlier ranges may matter, which is for the first member and
    ticker, and for the last trade.  What was reached at the end of a batch goes on in the next.
    """
    last, net, low, place, opening = None, 0, 0, 0, True
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        keys = [batch.column(k) for k in KEYS]
        begins = np.ones(n, bool)
        begins[0] = last != tuple(k[0].as_py() for k in keys)
        begins[1:] = np.logical_or(*[pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys])
        last = tuple(k[n - 1].as_py() for k in keys)
        quantity = batch.column("quantity").cast(pa.decimal128(38, 8))
        units = np.frombuffer(quantity.buffers()[1], "int64").reshape(-1, 2)[quantity.offset:quantity.offset + n, 0]
        signed = np.where(batch.column("is_sale").to_numpy(zero_copy_only=False), -units, units)
        if np.abs(signed.astype(float)).sum() + abs(net) + abs(low) > 2**62:
            signed = signed.astype(object)  # the sums need more than 64 bits
        run = np.cumsum(begins)
        sums = np.cumsum(signed)
        first = np.flatnonzero(begins)
        base = np.concatenate([[-net], sums[first] - signed[first]])
        nets = sums - base[run]
        # Ranks fall from one run to the next, so the lowest rank so far is always of the same run.
        ordered, rank = np.unique(nets, return_inverse=True)
        lows = np.minimum(ordered[np.minimum.accumulate(rank - run * n) + run * n], 0)
        lows = np.where(run == 0, np.minimum(lows, low), lows)
        lows_before = np.where(begins, 0, np.concatenate([[low], lows[:-1]]))
        opens = opening & (run == (place == 0))
        sold = np.where(signed < 0, lows - lows_before - signed, 0)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.arange(place, place + n)), _as_units(sold).cast(pa.decimal128(18, 8)), _as_units(nets - lows),
             _as_units(lows_before, opens), _as_units(lows, opens | (np.arange(n) == n - 1))],
            [*batch.schema.names, "place", "sold", "held_after", "low_before", "low"])
        net, low, place, opening = int(nets[-1]), int(lows[-1]), place + n, bool(opens[-1])


def matched_trades(trades: DataFrame, members: DataFrame, prices: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each priced trade of a known member with the units held before and after it.

    Trades go by day, time (null last) and side, purchases first; those without
    units are left out.  ``sold`` are the units of a sale that were held, and
    ``held_before`` and ``held_after`` the units around the trade.  ``part``
    and ``place`` give the order of the trades of one member and ticker.
    """
    spark = trades.sparkSession
    rows = (known_priced_trades(trades, members, prices).where("quantity > 0")
            .select(*KEYS, "txn_date", "txn_time", (F.col("txn_type") == SELL).alias("is_sale"), "quantity",
                    F.coalesce("percentage_fee", F.lit(0)).cast("decimal(5,2)").alias("fee"), "close"))
    order = [*KEYS, "txn_date", F.asc_nulls_last("txn_time"), "is_sale", "quantity", "fee"]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order).drop("txn_time")
              .withColumn("part", F.spark_partition_id()))
    added = ", ".join(f"{c} {_UNITS}" for c in ("held_after", "low_before", "low"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranges.schema.fields)
    # The ranges are stored, so that every later step sees the same ones.
    folder = new_work_dir(spark, "matched-trades")
    ranges.mapInArrow(_add_up, f"{fields}, place long, sold decimal(18,8), {added}").write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)

    # Only the last member and ticker of a range can go on in the next, so one row of each range tells what is held there.
    ends = (rows.join(F.broadcast(rows.groupBy("part").agg(F.max("place").alias("place"))), ["part", "place"])
            .select(*KEYS, "part", "low", (F.col("held_after") + F.col("low")).cast(_UNITS).alias("total")))
    upto = Window.partitionBy(*KEYS).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Nothing held is where the sum of all trades is lowest so far.
    starts = (ends.withColumn("sum", F.sum("total").over(upto).cast(_UNITS))
              .withColumn("lowest", F.min((F.col("sum") - F.col("total") + F.col("low")).cast(_UNITS)).over(upto))
              .select((F.col("part") + 1).alias("part"), F.struct(*KEYS).alias("of"),
                      (F.col("sum") - F.least(F.lit(0), "lowest")).cast(_UNITS).alias("start")))
    goes_on = (F.col("of.member_id") == F.col("member_id")) & (F.col("of.ticker") == F.col("ticker"))
    more = lambda low: F.when(goes_on, F.greatest(F.col("start") + F.col(low), F.lit(0)))
    before = F.col("held_after") + F.when(F.col("is_sale"), F.col("sold")).otherwise(-F.col("quantity"))
    with_more = lambda units, low: F.when(goes_on, units + more(low)).otherwise(units)
    return (rows.join(F.broadcast(starts), "part", "left")
            .select(*KEYS, "part", "place", "txn_date", "is_sale", "quantity", "fee", "close",
                    F.when(goes_on & F.col("is_sale"), F.col("sold") + more("low_before") - more("low")).otherwise(F.col("sold"))
                    .cast("decimal(18,8)").alias("sold"),
                    with_more(before, "low_before").cast(_UNITS).alias("held_before"),
                    with_more(F.col("held_after"), "low").cast(_UNITS).alias("held_after")))


def _total(amount: Column, where: Column) -> Column:
    return F.coalesce(F.sum(F.when(where, amount)), F.lit(0)).cast("double")


def _chained(steps: str, start: Column) -> Column:
    """The last value of a chain of ``value * keeps + adds``."""
    return F.aggregate(F.array_sort(steps), start, lambda value, step: value * step["keeps"] + step["adds"])


def realized_profit(matched: DataFrame) -> DataFrame:
    """Per member and ticker, units sold and held with what they cost on average, and the profit of the sales.

    The cost of the units held is a chain of steps: a purchase adds its value, a sale keeps
    the share of the units that are left.  Chains of one range are joined to one step, and these to the cost.
    """
    sale, bought = F.col("is_sale"), trade_value(F.col("quantity"), F.col("close"))
    left = F.coalesce(F.try_divide(F.col("held_after").cast("double"), F.col("held_before").cast("double")), F.lit(0.0))
    step = F.struct(F.col("place").alias("at"), F.when(sale, left).otherwise(1.0).alias("keeps"),
                    F.when(sale, 0.0).otherwise(bought.cast("double")).alias("adds"))
    parts = matched.groupBy(*KEYS, "part").agg(
        F.collect_list(step).alias("steps"), _total(bought, ~sale).alias("bought"),
        F.sum("sold").alias("sold_qty"), F.sum(F.when(sale, F.col("quantity") - F.col("sold")).otherwise(0)).alias("uncovered_qty"),
        F.sum(trade_value(F.col("sold"), F.col("close"))).alias("revenue"),
        F.sum(F.when(sale, -F.col("sold")).otherwise(F.col("quantity"))).alias("held_qty"))
    keeps = F.aggregate("steps", F.lit(1.0), lambda value, step: value * step["keeps"])
    joined = F.struct(F.col("part").alias("at"), keeps.alias("keeps"), _chained("steps", F.lit(0.0)).alias("adds"))
    sums = (parts.select(*KEYS, "bought", "sold_qty", "uncovered_qty", "revenue", "held_qty", joined.alias("step"))
            .groupBy(*KEYS).agg(F.collect_list("step").alias("steps"), *[
                F.sum(c).cast("double").alias(c) for c in ("bought", "sold_qty", "uncovered_qty", "revenue", "held_qty")])
            .withColumn("held_cost", _chained("steps", F.lit(0.0))))
    cost = F.col("bought") - F.col("held_cost")
    return sums.select(*KEYS, "sold_qty", "uncovered_qty", F.round("revenue", 4).alias("revenue"), F.round(cost, 4).alias("cost"),
                       F.round(F.col("revenue") - cost, 4).alias("realized_pnl"), "held_qty", F.round("held_cost", 4).alias("held_cost"))


@F.arrow_udf(T.DoubleType())
def _yearly_rate(flows: pa.Array, final_value: pa.Array) -> pa.Array:
    """The rate at which each member's flows and final value add up to nothing; null if none fits.

    The range of rates is halved for all members of a batch at once.
    """
    sizes, final = flows.value_lengths().to_numpy(), final_value.to_numpy()
    flow, years = (c.to_numpy() for c in flows.flatten().flatten())
    first = np.cumsum(sizes) - sizes

    def balance(log_growth: np.ndarray) -> np.ndarray:
        return final + np.add.reduceat(flow * np.exp(np.repeat(log_growth, sizes) * years), first)

    low, high = (np.full(len(final), np.log(g)) for g in (LEAST_GROWTH, MOST_GROWTH))
    fits = (balance(low) > 0) & (balance(high) < 0)
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        over = balance(middle) > 0
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    return pa.array(np.expm1(low), mask=~fits)


def money_weighted_return(matched: DataFrame, prices: DataFrame, day: dt.date | str) -> DataFrame:
    """Per member, what was put in and taken out up to ``day``, the value left, and the yearly rate that explains them.

    Fees make purchases dearer and sales poorer.  Only tickers with a price on
    ``day`` count.  The rate is null if no rate between a loss of 99% and a gain of 10,000% fits.  A member
    has one flow for each day at most, so the search runs inside one row.
    """
    day = as_date(day)
    last = daily_close(prices).where(F.col("market_date") == day).select("ticker", F.col("close").alias("last_close"))
    fee = F.when(F.col("is_sale"), -F.col("fee")).otherwise(F.col("fee")).cast("double") / 100
    units = F.when(F.col("is_sale"), F.col("sold")).otherwise(-F.col("quantity"))
    flow = trade_value(units, F.col("close")).cast("double") * (1 + fee)
    days = (matched.where(F.col("txn_date") <= day).join(F.broadcast(last), "ticker").groupBy("member_id", "txn_date")
            .agg(_total(-flow, ~F.col("is_sale")).alias("paid"), _total(flow, F.col("is_sale")).alias("received"),
                 F.sum(trade_value(-units, F.col("last_close"))).alias("left")))
    when = F.datediff(F.lit(day), "txn_date") / 365
    members = days.groupBy("member_id").agg(
        F.sum("paid").alias("invested"), F.sum("received").alias("returned"), F.sum("left").cast("double").alias("final_value"),
        F.collect_list(F.struct((F.col("received") - F.col("paid")).alias("flow"), when.alias("years"))).alias("flows"))

    return members.select("member_id", "invested", "returned", "final_value", _yearly_rate("flows", "final_value").alias("annual_return"))


def capital_gains(matched: DataFrame) -> DataFrame:
    """The purchase day of the units sold on each day, first bought first sold, with cost, proceeds, gain and days held.

    The units that a member bought of a ticker are numbered in order, and so are those sold.  Cut wherever a
    day's purchases or sales end, each stretch of numbers has one purchase day and one sale day.
    Units sold without a purchase have a null ``bought_on``.
    """
    days = matched.groupBy(*KEYS, "txn_date").agg(
        F.max("close").alias("close"), F.sum(F.when(F.col("is_sale"), 0).otherwise(F.col("quantity"))).cast(_UNITS).alias("bought"),
        F.sum("sold").cast(_UNITS).alias("sold"), F.sum(F.when(F.col("is_sale"), F.col("quantity") - F.col("sold")).otherwise(0)).cast(_UNITS).alias("open"))
    upto = Window.partitionBy(*KEYS).orderBy("txn_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    event = F.struct("txn_date", "close")
    ends = (days.withColumns({"bought_to": F.sum("bought").over(upto).cast(_UNITS), "sold_to": F.sum("sold").over(upto).cast(_UNITS)})
            .select(*KEYS, F.explode(F.array(
                F.struct(F.when(F.col("bought") > 0, F.col("bought_to")).alias("end"), event.alias("purchase"), F.lit(None).cast(
                    "struct<txn_date:date,close:decimal(18,2)>").alias("sale")),
                F.struct(F.when(F.col("sold") > 0, F.col("sold_to")).alias("end"), F.lit(None).cast(
                    "struct<txn_date:date,close:decimal(18,2)>").alias("purchase"), event.alias("sale")))).alias("e"))
            .where("e.end is not null").groupBy(*KEYS, F.col("e.end").alias("end"))
            .agg(F.max("e.purchase").alias("purchase"), F.max("e.sale").alias("sale")))
    order = Window.partitionBy(*KEYS).orderBy("end")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    matched_units = ends.select(
        *KEYS, (F.col("end") - F.coalesce(F.lag("end").over(order), F.lit(0))).alias("qty"),
        F.first("purchase", True).over(onward).alias("purchase"), F.first("sale", True).over(onward).alias("sale")).where("sale is not null")
    unmatched = days.where("open > 0").select(*KEYS, F.col("open").alias("qty"), F.lit(None).cast(
        "struct<txn_date:date,close:decimal(18,2)>").alias("purchase"), event.alias("sale"))
    value = lambda price: F.round(F.col("qty").cast("decimal(24,8)") * price.cast("decimal(14,2)"), 2).cast("double")
    return matched_units.unionByName(unmatched).select(
        *KEYS, F.col("purchase.txn_date").alias("bought_on"), F.col("sale.txn_date").alias("sold_on"), F.col("qty").cast("double").alias("qty"),
        value(F.col("purchase.close")).alias("cost"), value(F.col("sale.close")).alias("proceeds"),
        F.round(F.col("qty").cast("decimal(24,8)") * (F.col("sale.close") - F.col("purchase.close")).cast("decimal(14,2)"), 2).cast("double").alias("gain"),
        F.datediff("sale.txn_date", "purchase.txn_date").alias("days_held"))
