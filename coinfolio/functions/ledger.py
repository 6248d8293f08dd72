"""Column expressions for ledger semantics: sides, signed quantities, calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .money import QTY

BUY = "BUY"
SELL = "SELL"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_side(side_col: str | Column, side: str) -> Column:
    """Exact side match (``buy``, ``SELL `` and null do not match); never null."""
    return F.coalesce(col(side_col) == F.lit(side), F.lit(False))


def signed_qty(side_col: str | Column = "txn_type", qty_col: str | Column = "quantity") -> Column:
    """+quantity for an exact ``BUY``; -quantity for anything else, null side included."""
    q = col(qty_col).cast(QTY)
    return F.when(is_side(side_col, BUY), q).otherwise(-q)


def side_qty(side: str, side_col: str | Column = "txn_type",
             qty_col: str | Column = "quantity") -> Column:
    """Quantity on rows of one exact side, 0 on other rows; a null quantity stays null."""
    q = col(qty_col).cast(QTY)
    return F.when(is_side(side_col, side), q).otherwise(F.lit(0).cast(QTY))


def in_year(date_col: str | Column, year: int) -> Column:
    """Half-open date range for a calendar year, so Parquet can skip row groups."""
    d = col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def through_year(date_col: str | Column, year: int) -> Column:
    """Dates in ``year`` or earlier, as one pushable bound."""
    return col(date_col) < F.lit(dt.date(year + 1, 1, 1))


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def on_day(date_col: str | Column, day: dt.date | str) -> Column:
    return col(date_col) == F.lit(as_date(day))


def month_start(date_col: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(col(date_col), "month")
