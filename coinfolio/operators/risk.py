"""What members may lose in a day, and which members trade alike.

Both work on one row per member.  Trades are aggregated first, so that an
active account never makes a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from ..functions.ledger import BUY, as_date, is_side
from ..functions.money import position_value
from ..sources.sinks import cut_lineage
from .market import daily_close, daily_returns
from .portfolio import net_positions

# Members whose losses on all days are held in memory at a time.
_MEMBERS_AT_ONCE = 512


def _return_table(prices: DataFrame, day) -> tuple[dict[str, int], np.ndarray]:
    """Each ticker's column, and the returns by day and ticker (NaN where there is none).

    One number per ticker and calendar day, which doesn't grow with the ledger.
    """
    rows = (daily_returns(prices).where(F.col("change").isNotNull() & (F.col("market_date") <= F.lit(as_date(day))))
            .select("ticker", "market_date", "change").limit(DEFAULT_BROADCAST_ROWS + 1).toPandas())
    if len(rows) > DEFAULT_BROADCAST_ROWS:
        raise ValueError(f"more than {DEFAULT_BROADCAST_ROWS} daily returns; choose fewer tickers or days")
    table = rows.pivot(index="market_date", columns="ticker", values="change")
    return {t: i for i, t in enumerate(table.columns)}, table.to_numpy(dtype=float)


def worst_losses(values: np.ndarray, held: np.ndarray, returns: np.ndarray, one_in: int) -> tuple[np.ndarray, ...]:
    """Days, value at risk and expected shortfall of each portfolio (a row of ``values`` and ``held``).

    A day counts for a portfolio if everything held has a return on it.
    """
    missing = np.isnan(returns)
    counts = (held.astype(float) @ missing.T.astype(float)) == 0
    losses = np.where(counts, -(values @ np.where(missing, 0.0, returns).T), -np.inf)
    losses = -np.sort(-losses, axis=1)
    days = counts.sum(axis=1)
    at_risk, shortfall = np.full(len(values), np.nan), np.full(len(values), np.nan)
    for i in np.flatnonzero(days):
        worst = losses[i, :days[i] // one_in + 1]
        at_risk[i], shortfall[i] = worst[-1], worst.mean()
    return days, at_risk, shortfall


def value_at_risk(trades: DataFrame, members: DataFrame, prices: DataFrame, day, one_in: int = 20) -> DataFrame:
    """Per member, the loss that the portfolio of ``day`` would have exceeded on at most one in ``one_in`` past days.

    ``value`` is what the member holds on ``day`` in tickers with a price on it.  Each earlier
    day on which all of these have a return is a scenario; ``expected_shortfall`` is
    the mean of the losses from the value at risk upwards.  Without a scenario both are null.
    """
    closes = daily_close(prices).where(F.col("market_date") == F.lit(as_date(day))).select("ticker", "close")
    held = (net_positions(trades.where(F.col("txn_date") <= F.lit(as_date(day))), ["member_id", "ticker"])
            .where("net_qty <> 0").join(bounded_broadcast(closes, basis=prices), "ticker")
            .withColumn("value", position_value(F.col("net_qty"), F.col("close"))))
    portfolios = (held.groupBy("member_id").agg(
        F.sum("value").cast("double").alias("value"), F.collect_list("ticker").alias("tickers"),
        F.collect_list(F.col("value").cast("double")).alias("parts"))
        .join(members.select("member_id"), "member_id", "left_semi"))
    columns, returns = _return_table(prices, day)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _MEMBERS_AT_ONCE):
                part = batch.iloc[start:start + _MEMBERS_AT_ONCE]
                # The last column stands for tickers without any return.
                values = np.zeros((len(part), len(columns) + 1))
                held = np.zeros(values.shape, dtype=bool)
                for i, (tickers, parts) in enumerate(zip(part["tickers"], part["parts"])):
                    at = [columns.get(t, len(columns)) for t in tickers]
                    values[i, at], held[i, at] = parts, True
                no_return = np.full((len(returns), 1), np.nan)
                days, at_risk, shortfall = worst_losses(values, held, np.hstack([returns, no_return]), one_in)
                yield pd.DataFrame({"member_id": part["member_id"], "value": part["value"], "scenario_days": days,
                                    "value_at_risk": at_risk, "expected_shortfall": shortfall})

    measured = portfolios.mapInPandas(
        measure, "member_id string, value double, scenario_days long, value_at_risk double, expected_shortfall double")
    return measured.select("member_id", "value", "scenario_days", *[
        F.when(F.col("scenario_days") > 0, F.col(c)).alias(c) for c in ("value_at_risk", "expected_shortfall")])


def trading_habits(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Per known member with trades: their number, the share of purchases and the share of the most traded ticker."""
    per_ticker = trades.groupBy("member_id", "ticker").agg(
        F.count("*").alias("rows"), F.count_if(is_side("txn_type", BUY)).alias("buys"))
    return (per_ticker.groupBy("member_id").agg(
        F.sum("rows").alias("trade_count"), (F.sum("buys") / F.sum("rows")).alias("buy_share"),
        (F.max("rows") / F.sum("rows")).alias("top_ticker_share"))
        .join(members.select("member_id"), "member_id", "left_semi"))


def segments(habits: DataFrame, k: int = 5, starts: int = 12) -> DataFrame:
    """Adds ``segment``, the number of the group of members with similar habits (k-means).

    The number of trades counts by its logarithm, and each habit by its distance from
    the mean in standard deviations.  Members with equal habits are one weighted point.
    The best of several starts is taken, as one alone may end in a poor grouping.
    With no more than ``k`` different habits, each is a group.
    """
    axes = {"trade_count": F.ln("trade_count"), "buy_share": F.col("buy_share"), "top_ticker_share": F.col("top_ticker_share")}
    habits = cut_lineage(habits.sparkSession, habits)
    spread = habits.select(*[f(c).alias(f"{name}_{c}") for c in axes for name, f in (
        ("mean", lambda c: F.avg(axes[c])), ("sd", lambda c: F.stddev_pop(axes[c])))]).first()
    if spread[0] is None:
        return habits.withColumn("segment", F.lit(None).cast("int"))
    scaled = [((x - F.lit(spread[f"mean_{c}"])) / F.lit(spread[f"sd_{c}"]) if spread[f"sd_{c}"] else F.lit(0.0)).alias(f"{c}_scaled")
              for c, x in axes.items()]
    distinct = habits.groupBy(*axes).agg(F.count("*").cast("double").alias("members")).select("*", *scaled)
    points = VectorAssembler(inputCols=[f"{c}_scaled" for c in axes], outputCol="point").transform(distinct)
    points = cut_lineage(habits.sparkSession, points.select(*axes, "members", "point"))
    if points.limit(k + 1).count() <= k:
        grouped = points.withColumn("segment", F.row_number().over(Window.orderBy(*axes)) - 1)
    else:
        # Random starts are k different points; the default start may find fewer and then fails.
        fitted = [KMeans(k=k, seed=seed, maxIter=50, initMode="random", featuresCol="point", predictionCol="segment",
                         weightCol="members").fit(points) for seed in range(starts)]
        grouped = min(fitted, key=lambda model: model.summary.trainingCost).transform(points)
    return habits.join(grouped.select(*axes, "segment"), list(axes))
