"""Last known prices, past reports, volatility and subtotals against plain Python; tables that replace their previous run."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from coinfolio.plans import jobs
from coinfolio.plans import portfolio_reports as pr
from coinfolio.plans import trade_reports as tr
from coinfolio.sources import load_ledger, read_latest

from .ledger_builder import PRICES, write_ledger

DAY = dt.timedelta(days=1)


def cents(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def tables(spark, folder):
    """Members by id, the highest price of each ticker and day, and all trades."""
    led, close = load_ledger(spark, folder), {}
    for r in led.prices.collect():
        if r.price is not None:
            close[r.ticker, r.market_date] = max(r.price, close.get((r.ticker, r.market_date), r.price))
    return {r.member_id: r.region for r in led.members.collect()}, close, led.trades.collect()


def test_trades_at_last_price(spark, folder, tables):
    _, close, trades = tables
    expected = []
    for r in trades:
        day = next((r.txn_date - i * DAY for i in range(8) if (r.ticker, r.txn_date - i * DAY) in close), None)
        price = close.get((r.ticker, day))
        expected.append((*r, day, price, None if price is None or r.quantity is None else cents(r.quantity * price)))
    assert sorted(map(str, map(tuple, tr.trades_at_last_price(spark, folder).collect()))) == sorted(map(str, expected))


def test_holdings_known_at(spark, folder, tables):
    rows = set(map(tuple, tables[2]))
    expected = {}
    for year, month in {(r[8].year, r[8].month) for r in rows}:
        report = dt.date(year + month // 12, month % 12 + 1, 1)
        known = [r for r in rows if r[8].date() < report]
        latest = defaultdict(lambda: dt.datetime.min)
        for r in known:
            latest[r[0]] = max(latest[r[0]], r[8])
        for r in known:
            if r[0] is None or r[8] == latest[r[0]]:
                units = (r[5] or Decimal(0)) * (1 if r[4] == "BUY" else -1)
                expected[report, r[1], r[2]] = expected.get((report, r[1], r[2]), 0) + units
    found = pr.holdings_known_at(spark, folder).collect()
    assert {tuple(r)[:3]: r.holding for r in found} == {key: float(units) for key, units in expected.items()}
    assert len(found) == len(expected)


def test_traded_value_subtotals(spark, folder, tables):
    region, close, trades = tables
    sums = defaultdict(lambda: [0, set(), {"BUY": Decimal(0), "SELL": Decimal(0)}])
    for r in trades:
        if r.member_id in region and r.txn_type in ("BUY", "SELL") and (r.ticker, r.txn_date) in close:
            for total in product((True, False), repeat=3):
                kept = [None if t else v for t, v in zip(total, (region[r.member_id], r.ticker, r.txn_date.year))]
                level = sums[(*kept, *total)]
                level[0] += 1
                level[1].add(r.member_id)
                level[2][r.txn_type] += (r.quantity or 0) * close[r.ticker, r.txn_date]
    expected = {key: (n, len(who), cents(value["BUY"]), cents(value["SELL"])) for key, (n, who, value) in sums.items()}
    found = pr.traded_value_subtotals(spark, folder).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == expected
    assert len(found) == len(expected)


def test_traders_in_period(spark, folder, tables):
    months = defaultdict(lambda: defaultdict(set))
    for r in tables[2]:
        months[r.ticker][r.txn_date.replace(day=1)].add(r.member_id)
    expected = {(ticker, a, b): len(set().union(*(who for m, who in own.items() if a <= m <= b)))
                for ticker, own in months.items() for a in own for b in own if a <= b}
    found = {tuple(r)[:3]: r.traders_estimate for r in jobs.approx_traders_in_period(spark, folder).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[key] - n) <= 0.1 * n for key, n in expected.items())


def test_holdings_restatement(spark, folder, tables):
    ascii_case = lambda text, low, up: None if text is None else "".join(chr(ord(c) + up) if low <= c <= chr(ord(low) + 25) else c for c in text.strip(" \t\r\n"))
    raw = [tuple(r) for r in tables[2]]
    mended = [(r[0], ascii_case(r[1], "A", 32), ascii_case(r[2], "a", -32), r[3], ascii_case(r[4], "a", -32), *r[5:]) for r in raw]
    latest = defaultdict(lambda: dt.datetime.min)
    for r in mended:
        latest[r[0]] = max(latest[r[0]], r[8])
    newest = [r for r in mended if r[0] is None or r[8] == latest[r[0]]]
    sums = defaultdict(lambda: [Decimal(0)] * 4)
    for i, rows in enumerate((raw, mended, newest, set(newest))):
        for r in rows:
            own = list(sums[r[1], r[2]])
            own[i] += (r[5] or 0) * (1 if r[4] == "BUY" else -1)
            sums[r[1], r[2]] = own
    expected = {key: tuple(map(float, (a, b - a, c - b, d - c, d))) for key, (a, b, c, d) in sums.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in tr.holdings_restatement(spark, folder).collect()} == expected


def test_a_new_run_replaces_the_table(spark, tmp_path):
    folder = write_ledger(spark, str(tmp_path / "first"))
    first = {tuple(r) for r in jobs.year_end_price_table(spark, folder).collect()}
    table = jobs.built_table(spark, folder, "year-end-prices")
    assert {tuple(r) for r in read_latest(spark, table).collect()} == first
    other = write_ledger(spark, str(tmp_path / "second"), prices=PRICES[:0])
    os.rename(tmp_path / "first", tmp_path / "before")
    os.rename(tmp_path / "second", tmp_path / "first")
    assert other != folder and jobs.year_end_price_table(spark, folder).count() == 0
    assert first and read_latest(spark, table).count() == 0
