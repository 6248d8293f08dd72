"""Value at risk and groups of traders against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from coinfolio.operators import risk
from coinfolio.plans import profit_reports, trade_reports
from coinfolio.sources import load_ledger

from .conftest import rows_match
from .ledger_builder import write_ledger

END = dt.date(2021, 8, 29)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_value_at_risk(spark, data_root, name):
    folder = os.path.join(data_root, name)
    led = load_ledger(spark, folder)
    close, held = {}, defaultdict(int)
    for r in led.prices.where("price is not null").collect():
        close[r.ticker, r.market_date] = max(r.price, close.get((r.ticker, r.market_date), r.price))
    change = {(t, d): float(p) / float(before) - 1 for (t, d), p in close.items()
              if d <= END and (before := close.get((t, d - dt.timedelta(days=1))))}
    known = {r.member_id for r in led.members.collect()}
    for r in led.trades.where("quantity is not null").collect():
        if r.txn_date <= END and r.member_id in known:
            held[r.member_id, r.ticker] += r.quantity if r.txn_type == "BUY" else -r.quantity
    portfolios = defaultdict(dict)
    for (member, ticker), units in held.items():
        if units and (ticker, END) in close:
            portfolios[member][ticker] = float(units * close[ticker, END])
    expected = []
    for member, parts in portfolios.items():
        losses = sorted((-sum(v * change[t, d] for t, v in parts.items()) for d in {d for _, d in change}
                         if all((t, d) in change for t in parts)), reverse=True)
        worst = losses[:len(losses) // 20 + 1]
        expected.append((member, sum(parts.values()), len(losses), worst[-1] if losses else None, fmean(worst) if losses else None))
    assert expected
    ok, why = rows_match(profit_reports.member_value_at_risk(spark, folder).collect(), expected, abs_tol=1e-5)
    assert ok, why


def test_a_portfolio_without_returns_has_no_value_at_risk(spark, tmp_path):
    prices = [("BTC", "2021-08-29", 100, 1, 1), ("ETH", "2021-08-28", 10, 1, 1), ("ETH", "2021-08-29", 8, 1, 1)]
    trades = [(1, "m1", "BTC", "2021-08-01", "BUY", "2", "0", "09:00"), (2, "m2", "ETH", "2021-08-01", "BUY", "3", "0", "09:00"),
              (3, "m3", "ETH", "2021-08-01", "BUY", "3", "0", "09:00"), (4, "m3", "ETH", "2021-08-01", "SELL", "3", "0", "10:00")]
    folder = write_ledger(spark, str(tmp_path / "ledger"), prices=prices, trades=trades)
    ok, why = rows_match(profit_reports.member_value_at_risk(spark, folder).collect(),
                         [("m1", 200.0, 0, None, None), ("m2", 24.0, 1, 4.8, 4.8)])
    assert ok, why


def _cost(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def _least_cost(points, k, starts=200):
    """The best of many plain k-means runs."""
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(starts):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centres[g] for g in range(k)])
        best = min(best, _cost(points, groups))
    return best


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_member_segments(spark, data_root, name):
    folder = os.path.join(data_root, name)
    led = load_ledger(spark, folder)
    known, tickers, buys = {r.member_id for r in led.members.collect()}, defaultdict(Counter), Counter()
    for r in led.trades.collect():
        if r.member_id in known:
            tickers[r.member_id][r.ticker] += 1
            buys[r.member_id] += r.txn_type == "BUY"
    expected = [(m, c.total(), buys[m] / c.total(), max(c.values()) / c.total()) for m, c in tickers.items()]
    got = trade_reports.member_segments(spark, folder).collect()
    ok, why = rows_match([r[:4] for r in got], expected)
    assert ok, why
    points = np.array([[np.log(r[1]), r[2], r[3]] for r in got])
    spread = points.std(axis=0)
    points = (points - points.mean(axis=0)) / np.where(spread == 0, 1, spread)
    groups = np.array([r.segment for r in got])
    assert set(groups) <= set(range(5))
    assert _cost(points, groups) <= 1.1 * _least_cost(points, 5)


def test_segments_of_no_and_of_equal_members(spark):
    habits = "member_id string, trade_count long, buy_share double, top_ticker_share double"
    assert risk.segments(spark.createDataFrame([], habits)).collect() == []
    alike = spark.createDataFrame([(m, 4, 0.5, 1.0) for m in "abc"], habits)
    assert {r.segment for r in risk.segments(alike).collect()} == {0}
