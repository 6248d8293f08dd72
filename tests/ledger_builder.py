"""Builds small ledgers as Parquet tables under the declared schemas.

The base ledger is five members, sixteen prices and ten trades whose report
values can be worked out by hand.  Names, regions and amounts are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from coinfolio.sources.tables import MEMBERS_SCHEMA, PRICES_SCHEMA, TRADES_SCHEMA

MEMBERS = [
    ("m1", "Ada", "United States"),
    ("m2", "Ben", "United States"),
    ("m3", "Eve", "Australia"),
    ("m4", "Kim", "Australia"),
    ("m5", "Zed", "India"),
]

# ticker, day, price, open, high
PRICES = [
    ("BTC", "2017-01-01", 100, 90, 110),
    ("BTC", "2017-12-30", 180, 170, 190),
    ("BTC", "2017-12-31", 200, 180, 210),
    ("BTC", "2018-12-31", 150, 160, 165),
    ("BTC", "2019-12-31", 300, 290, 310),
    ("BTC", "2020-06-15", 400, 400, 420),
    ("BTC", "2020-12-31", 500, 450, 510),
    ("BTC", "2021-08-29", 1000, 990, 1010),
    ("ETH", "2017-01-01", 10, 9, 11),
    ("ETH", "2017-12-31", 20, 19, 21),
    ("ETH", "2018-12-31", 15, 16, 17),
    ("ETH", "2019-06-15", 25, 24, 26),
    ("ETH", "2019-12-31", 30, 29, 31),
    ("ETH", "2020-06-15", 40, 45, 46),
    ("ETH", "2020-12-31", 50, 48, 51),
    ("ETH", "2021-08-29", 80, 79, 81),
]

# id, member, ticker, day, side, quantity, fee %, time of day
TRADES = [
    (1, "m1", "BTC", "2017-01-01", "BUY", "10", "1.00", "09:00"),
    (2, "m1", "ETH", "2017-01-01", "BUY", "20", "1.00", "09:00"),
    (3, "m1", "BTC", "2018-12-31", "BUY", "2", "1.00", "09:00"),
    (4, "m1", "ETH", "2019-06-15", "SELL", "5", "1.00", "09:00"),
    (5, "m1", "BTC", "2020-06-15", "SELL", "4", "1.00", "09:00"),
    (6, "m1", "ETH", "2020-06-15", "SELL", "5", "1.00", "09:00"),
    (7, "m1", "BTC", "2021-03-03", "BUY", "1", "1.00", "09:00"),
    (8, "m2", "BTC", "2017-01-01", "BUY", "10", "0.50", "09:00"),
    (9, "m3", "ETH", "2017-01-01", "BUY", "8", "0.50", "09:00"),
    (10, "m3", "ETH", "2019-12-31", "SELL", "2", "0.50", "09:00"),
]


def _day(s):
    return None if s is None else dt.date.fromisoformat(s)


def _dec(x):
    return None if x is None else Decimal(str(x))


def price_rows(prices):
    return [(t, _day(d), _dec(p), _dec(o), _dec(h), None, None) for t, d, p, o, h in prices]


def trade_rows(trades):
    out = []
    for txn_id, member, ticker, day, side, qty, fee, clock in trades:
        when = None
        if clock is not None and day is not None:
            hh, mm = clock.split(":")
            when = dt.datetime.combine(_day(day), dt.time(int(hh), int(mm)))
        arrived = (when or dt.datetime.combine(_day(day), dt.time(0))) + dt.timedelta(minutes=1)
        out.append((txn_id, member, ticker, _day(day), side, _dec(qty), _dec(fee), when, arrived))
    return out


def write_ledger(spark, folder, members=MEMBERS, prices=PRICES, trades=TRADES) -> str:
    """Write the three tables as Parquet under ``folder``; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(members, MEMBERS_SCHEMA).write.parquet(os.path.join(folder, "members.parquet"))
    spark.createDataFrame(price_rows(prices), PRICES_SCHEMA).write.parquet(
        os.path.join(folder, "prices.parquet"))
    spark.createDataFrame(trade_rows(trades), TRADES_SCHEMA).write.parquet(
        os.path.join(folder, "trades.parquet"))
    return folder


def with_trade(trades, txn_id, **changes):
    """A copy of ``trades`` with one trade's fields changed."""
    fields = ["txn_id", "member", "ticker", "day", "side", "qty", "fee", "clock"]
    out = []
    for t in trades:
        if t[0] == txn_id:
            d = dict(zip(fields, t))
            d.update(changes)
            t = tuple(d[f] for f in fields)
        out.append(t)
    return out
