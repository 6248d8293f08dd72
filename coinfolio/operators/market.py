"""Price-table operators: profiles, averages, day directions and snapshots.

The price table is a dimension of tickers x days that does not grow with the
ledger, so results here are small; operators still avoid windows over whole
tickers and keep date filters as plain ranges that reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ledger import in_year, on_day
from ..functions.money import PRICE, exact_mean2, ratio2


def price_profile(prices: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Row count, distinct market days and date range, overall or per ``by``."""
    aggs = [
        F.count("*").alias("total_records"),
        F.count("market_date").alias("dated_records"),
        F.count_distinct("market_date").alias("unique_records"),
        F.min("market_date").alias("min_date"),
        F.max("market_date").alias("max_date"),
    ]
    return prices.groupBy(*by).agg(*aggs)


def average_price(prices: DataFrame, ticker: str, year: int, monthly: bool = False) -> DataFrame:
    """Mean price of ``ticker`` over ``year``, or per month number of that year.

    Returns ``price_sum`` (exact) and ``price_count``; callers round or not.
    """
    rows = prices.where((F.col("ticker") == ticker) & in_year("market_date", year))
    keys = [F.month("market_date").alias("month_id")] if monthly else []
    return rows.groupBy(*keys).agg(
        F.sum("price").alias("price_sum"), F.count("price").alias("price_count"))


def monthly_price_stats(prices: DataFrame) -> DataFrame:
    """Per ticker, year and month: row count and rounded mean price."""
    return (prices
            .groupBy("ticker", F.year("market_date").alias("year"),
                     F.month("market_date").alias("month"))
            .agg(F.count("*").alias("days"), F.sum("price").alias("s"), F.count("price").alias("n"))
            .select("ticker", "year", "month", "days", exact_mean2("s", "n").alias("avg_price")))


def day_directions(prices: DataFrame, year: int | None = None,
                   by: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Counts of up days (price > open) and down days (price < open).

    Flat days and rows with a null price or open count only in ``total_days``.
    """
    rows = prices if year is None else prices.where(in_year("market_date", year))
    return rows.groupBy(*by).agg(
        F.count("*").alias("total_days"),
        F.count_if(F.col("price") > F.col("open")).alias("breakout_days"),
        F.count_if(F.col("price") < F.col("open")).alias("non_breakout_days"),
        F.min("market_date").alias("first_date"),
        F.max("market_date").alias("last_date"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )


def direction_percentages(directions: DataFrame) -> DataFrame:
    """Adds rounded percentages of up and down days among all days."""
    return directions.withColumns({
        "percent_breakout": ratio2("breakout_days", "total_days", factor=100),
        "percent_non_breakout": ratio2("non_breakout_days", "total_days", factor=100),
    })


def price_snapshot(prices: DataFrame, day: dt.date | str) -> DataFrame:
    """Every price row of ``day``: ``ticker, price``; repeats are kept."""
    return prices.where(on_day("market_date", day)).select("ticker", "price")


def snapshot_counts(prices: DataFrame, day: dt.date | str) -> DataFrame:
    """Price rows of ``day`` per ticker: ``ticker, price_sum, price_rows``.

    ``price_sum`` adds the non-null prices of the day's rows and ``price_rows``
    counts all of them, so a join to it stands for a join to every row.
    """
    return (prices.where(on_day("market_date", day))
            .groupBy("ticker")
            .agg(F.sum("price").cast(PRICE).alias("price_sum"),
                 F.count("*").alias("price_rows")))


def snapshot_one_price(prices: DataFrame, day: dt.date | str) -> DataFrame:
    """One price per ticker on ``day`` and the number of rows holding it.

    When the day holds different prices the highest wins (the reports leave
    that case open); identical repeats are counted in ``price_rows``.
    """
    per_price = (prices.where(on_day("market_date", day))
                 .groupBy("ticker", "price").agg(F.count("*").alias("price_rows")))
    order = F.coalesce(F.col("price"), F.lit(-1).cast(PRICE))
    best = F.max_by(F.struct("price", "price_rows"), order)
    return (per_price.groupBy("ticker").agg(best.alias("b"))
            .select("ticker", F.col("b.price").alias("price"), F.col("b.price_rows").alias("price_rows")))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Per ticker: the greatest market day and the highest price of that day.

    One aggregation: the maximum of (day, price) structs, where a null price
    sorts below any number, so it is chosen only when the day has no other.
    """
    latest = F.max(F.struct(F.col("market_date"), F.col("price")))
    return (prices.where(F.col("market_date").isNotNull()).groupBy("ticker").agg(latest.alias("l"))
            .select("ticker", F.col("l.market_date").alias("latest_date"), F.col("l.price").alias("price")))


def year_end_prices(prices: DataFrame) -> DataFrame:
    """Distinct prices on each ticker's last December market day of each year.

    A year without December rows has no row; two different prices on that day
    give two rows, identical repeats collapse and a null price is one value.
    """
    december = (prices.where(F.month("market_date") == 12)
                .select("ticker", F.year("market_date").alias("market_year"), "market_date", "price"))
    last_day = december.groupBy("ticker", "market_year").agg(F.max("market_date").alias("market_date"))
    return (december.join(last_day, ["ticker", "market_year", "market_date"])
            .select("market_year", "ticker", "price").distinct())


def one_year_end_price(year_end: DataFrame) -> DataFrame:
    """One year-end price per ticker and year (the highest when they conflict)."""
    order = F.coalesce(F.col("price"), F.lit(-1).cast(PRICE))
    return (year_end.groupBy("ticker", "market_year")
            .agg(F.max_by("price", order).alias("price")))


def repeated_price_days(prices: DataFrame) -> DataFrame:
    """Ticker days held by two or more rows, and whether their prices differ."""
    return (prices.groupBy("ticker", "market_date")
            .agg(F.count("*").alias("row_count"),
                 F.count_distinct("price").alias("distinct_prices"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"))
            .where(F.col("row_count") >= 2))


def price_gaps(prices: DataFrame) -> DataFrame:
    """Per ticker, the calendar days missing between its first and last day.

    The per-ticker day set is bounded by the calendar span of its history, not
    by the size of the ledger.
    """
    per_ticker = prices.where(F.col("market_date").isNotNull()).groupBy("ticker").agg(
        F.min("market_date").alias("first_date"),
        F.max("market_date").alias("last_date"),
        F.count_distinct("market_date").alias("days_present"),
        F.collect_set("market_date").alias("present"))
    span = F.date_diff("last_date", "first_date") + 1
    return per_ticker.select(
        "ticker", "first_date", "last_date", "days_present",
        (span - F.col("days_present")).cast("long").alias("days_missing"),
        F.array_except(F.sequence("first_date", "last_date"), F.col("present")).alias("missing_dates"))


def day_price_totals(prices: DataFrame) -> DataFrame:
    """One row per ticker and day: summed non-null prices and the row count.

    A join to this unique key stands for a join to every price row of the day:
    a trade meets ``day_rows`` rows and its values add up over ``day_price``.
    """
    return (prices.groupBy("ticker", "market_date")
            .agg(F.sum("price").cast(PRICE).alias("day_price"),
                 F.count("*").cast("int").alias("day_rows")))


def mean_of(total: str, count: str, rounded: bool) -> F.Column:
    """Mean from an exact sum and a count: rounded to 2 places, or a raw double."""
    if rounded:
        return exact_mean2(total, count)
    return F.try_divide(F.col(total).cast("double"), F.col(count))


__all__ = [
    "average_price",
    "daily_close",
    "day_directions",
    "day_price_totals",
    "direction_percentages",
    "latest_prices",
    "max_drawdown",
    "mean_of",
    "monthly_price_stats",
    "one_year_end_price",
    "price_gaps",
    "price_profile",
    "price_snapshot",
    "repeated_price_days",
    "snapshot_counts",
    "snapshot_one_price",
    "year_end_prices",
]


def daily_close(prices: DataFrame) -> DataFrame:
    """One close per ticker and day: the highest non-null price of the day's rows."""
    return (prices.where(F.col("price").isNotNull() & F.col("market_date").isNotNull())
            .groupBy("ticker", "market_date").agg(F.max("price").alias("close")))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Per ticker, the largest fall from a running peak close to a later close.

    The trough is the earliest day with the deepest fall; the peak is the
    earliest day at or before it holding the running peak.  The window runs
    over one row per ticker and day, a series bounded by the calendar.
    """
    closes = daily_close(prices)
    upto = (Window.partitionBy("ticker").orderBy("market_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    day_number = F.datediff(F.col("market_date"), F.lit(dt.date(1970, 1, 1)))
    # highest close so far; among equal closes the earliest day (largest -day)
    peak = F.max(F.struct(F.col("close").alias("price"), (-day_number).alias("neg_day")))
    staged = closes.select("ticker", "market_date", "close", peak.over(upto).alias("p"))
    staged = staged.select(
        "ticker", "market_date", "close", F.col("p.price").alias("peak"),
        F.date_add(F.lit(dt.date(1970, 1, 1)), -F.col("p.neg_day")).alias("peak_date"),
        F.try_divide(F.col("close"), F.col("p.price")).alias("ratio"))
    order = F.struct((-F.col("ratio")).alias("fall"),
                     (-F.datediff("market_date", F.lit(dt.date(1970, 1, 1)))).alias("early"))
    worst = F.max_by(F.struct("market_date", "close", "peak", "peak_date"), order)
    return (staged.groupBy("ticker").agg(worst.alias("w"))
            .select("ticker", F.col("w.peak_date").alias("peak_date"),
                    F.col("w.peak").cast("double").alias("peak_price"),
                    F.col("w.market_date").alias("trough_date"),
                    F.col("w.close").cast("double").alias("trough_price"),
                    ratio2(F.col("w.peak") - F.col("w.close"), F.col("w.peak"), factor=100)
                    .alias("max_drawdown_pct")))


def return_correlation(prices: DataFrame) -> DataFrame:
    """For each pair of tickers, the correlation of their daily returns on days that both have one.

    A return needs a price on the day and on the calendar day before.
    """
    days = prices.groupBy("ticker", "market_date").agg(F.max("price").cast("double").alias("price"))
    order = Window.partitionBy("ticker").orderBy("market_date")
    before = F.when(F.date_sub("market_date", 1) == F.lag("market_date").over(order), F.lag("price").over(order))
    returns = (days.withColumn("change", F.try_divide("price", before) - 1).where(F.col("change").isNotNull())
               .select("ticker", "market_date", "change"))
    other = returns.select(F.col("ticker").alias("ticker_b"), "market_date", F.col("change").alias("change_b"))
    both = (returns.withColumnRenamed("ticker", "ticker_a").join(other, "market_date").where("ticker_a < ticker_b")
            .groupBy("ticker_a", "ticker_b").agg(
                F.count("*").alias("days"), F.corr("change", "change_b").alias("r"),
                ((F.min("change") < F.max("change")) & (F.min("change_b") < F.max("change_b"))).alias("varied")))
    tickers = prices.agg(F.array_sort(F.collect_set("ticker")).alias("tickers"))
    pairs = (tickers.select("tickers", F.explode("tickers").alias("ticker_a"))
             .select("ticker_a", F.explode(F.filter("tickers", lambda t: t > F.col("ticker_a"))).alias("ticker_b")))
    return pairs.join(both, ["ticker_a", "ticker_b"], "left").select(
        "ticker_a", "ticker_b", F.coalesce("days", F.lit(0)).cast("long").alias("common_days"),
        F.when(F.col("varied"), F.col("r")).alias("correlation"))


def daily_returns(prices: DataFrame) -> DataFrame:
    """(ticker, market_date, close, change): each day's close and its change from the calendar day before, null without one."""
    closes = daily_close(prices)
    order = Window.partitionBy("ticker").orderBy("market_date")
    before = F.when(F.date_sub("market_date", 1) == F.lag("market_date").over(order), F.lag("close").over(order))
    return closes.withColumn("change", F.try_divide(F.col("close").cast("double"), before.cast("double")) - 1)


def rolling_volatility(prices: DataFrame, days: int = 30) -> DataFrame:
    """Per ticker and day with a price, the mean price and the volatility of the last ``days`` calendar days.

    Days without a price neither count nor make the window longer.  Volatility is the sample
    standard deviation of the daily returns in the window.
    """
    number = F.datediff("market_date", F.lit(dt.date(1970, 1, 1)))
    window = Window.partitionBy("ticker").orderBy(number).rangeBetween(1 - days, 0)
    return (daily_returns(prices).select(
        "ticker", "market_date", F.count("*").over(window).alias("price_days"), F.sum("close").over(window).alias("total"),
        F.count("change").over(window).alias("return_days"), F.stddev_samp("change").over(window).alias("volatility"))
            .select("ticker", "market_date", "price_days", exact_mean2("total", "price_days").alias("mean_price"), "return_days",
                    F.when(F.col("return_days") > 1, F.col("volatility")).alias("volatility")))


def last_known_prices(prices: DataFrame, most_days: int) -> DataFrame:
    """(ticker, day, price_date, price): the latest close on each day, for days up to ``most_days`` after it."""
    closes = daily_close(prices)
    until = F.date_sub(F.lead("market_date").over(Window.partitionBy("ticker").orderBy("market_date")), 1)
    lasting = closes.withColumn("last", F.least(F.date_add("market_date", most_days), until))
    return lasting.select("ticker", F.explode(F.sequence("market_date", "last")).alias("day"), F.col("market_date").alias("price_date"),
                         F.col("close").alias("price"))
