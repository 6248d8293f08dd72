"""Realised profits, yearly returns and capital gains against a plain loop over each member's trades."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict, deque
from decimal import Decimal
from fractions import Fraction

import pytest

from coinfolio.operators import cost_basis as C
from coinfolio.sources import load_ledger

DAY = dt.date(2021, 8, 29)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ledger(request, spark, data_root):
    """Matched trades in few large and many small ranges, the prices, and the plain trades in order."""
    led = load_ledger(spark, os.path.join(data_root, request.param))
    price = {}
    for r in led.prices.collect():
        if r.price is not None:
            price[r.ticker, r.market_date] = max(r.price, price.get((r.ticker, r.market_date), r.price))
    known, own = {r.member_id for r in led.members.collect()}, defaultdict(list)
    for r in led.trades.collect():
        if r.member_id in known and r.txn_type in ("BUY", "SELL") and (r.quantity or 0) > 0 and (r.ticker, r.txn_date) in price:
            own[r.member_id, r.ticker].append((r.txn_date, r.txn_time is None, r.txn_time or dt.datetime.min, r.txn_type == "SELL",
                                               r.quantity, r.percentage_fee or 0, price[r.ticker, r.txn_date]))
    matched = C.matched_trades(led.trades, led.members, led.prices, partitions=40)
    busiest = max(own, key=lambda k: len(own[k]))
    parts = matched.where((matched.member_id == busiest[0]) & (matched.ticker == busiest[1])).select("part").distinct().count()
    assert parts > 1  # the busiest member's trades are split over tasks
    return matched, led.prices, price, {key: sorted(trades) for key, trades in own.items()}


def test_realized_profit(ledger):
    matched, _, _, own = ledger
    expected = {}
    for key, trades in own.items():
        held = cost = sold = spent = earned = Fraction(0)
        uncovered = Fraction(0)
        for *_, sale, q, _, p in trades:
            q, p = Fraction(q), Fraction(p)
            if not sale:
                held, cost = held + q, cost + q * p
                continue
            units = min(q, held)
            gone = cost * units / held if held else Fraction(0)
            sold, uncovered, spent, earned = sold + units, uncovered + q - units, spent + gone, earned + units * p
            held, cost = held - units, cost - gone
        expected[key] = [sold, uncovered, earned, spent, earned - spent, held, cost]
    found = {(r.member_id, r.ticker): list(r)[2:] for r in C.realized_profit(matched).collect()}
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx([float(v) for v in values], rel=1e-12, abs=1.01e-4), key


def test_money_weighted_return(ledger):
    matched, prices, price, own = ledger
    flows, final = defaultdict(list), defaultdict(float)
    for (member, ticker), trades in own.items():
        if (ticker, DAY) not in price:
            continue
        held = Fraction(0)
        for day, *_, sale, q, fee, p in trades:
            if day > DAY:
                continue
            units = min(Fraction(q), held) if sale else -Fraction(q)
            held -= units
            flows[member].append((float(units * Fraction(p)) * (1 - float(fee) / 100 if sale else 1 + float(fee) / 100), (DAY - day).days / 365, sale))
        final[member] += float(held * Fraction(price[ticker, DAY]))
    found = {r.member_id: r for r in C.money_weighted_return(matched, prices, DAY).collect()}
    assert found.keys() == flows.keys()
    rates = 0
    for member, own_flows in flows.items():
        r = found[member]
        balance = lambda i: final[member] + sum(flow * (1 + i) ** years for flow, years, _ in own_flows)
        assert r.invested == pytest.approx(-sum(f for f, _, sale in own_flows if not sale), rel=1e-9)
        assert r.returned == pytest.approx(sum(f for f, _, sale in own_flows if sale), rel=1e-9, abs=1e-9)
        assert r.final_value == pytest.approx(final[member], rel=1e-9, abs=1e-9)
        if balance(-0.99) > 0 > balance(100):
            size = final[member] + sum(abs(flow) * (1 + r.annual_return) ** years for flow, years, _ in own_flows)
            assert abs(balance(r.annual_return)) <= 1e-6 * size
            rates += 1
        else:
            assert r.annual_return is None
    assert rates > 5


def test_capital_gains(ledger):
    matched, _, _, own = ledger
    expected = defaultdict(Fraction)
    price = {}
    for (member, ticker), trades in own.items():
        lots = deque()
        for day, *_, sale, q, _, p in trades:
            q, price[ticker, day] = Fraction(q), Fraction(p)
            if not sale:
                lots.append([day, q])
            while sale and q:
                if not lots:
                    expected[member, ticker, None, day] += q
                    break
                units = min(q, lots[0][1])
                expected[member, ticker, lots[0][0], day] += units
                q, lots[0][1] = q - units, lots[0][1] - units
                if not lots[0][1]:
                    lots.popleft()
    found = {(r.member_id, r.ticker, r.bought_on, r.sold_on): r for r in C.capital_gains(matched).collect()}
    assert found.keys() == expected.keys()
    for (member, ticker, bought_on, sold_on), units in expected.items():
        r, sold_at = found[member, ticker, bought_on, sold_on], price[ticker, sold_on]
        assert r.qty == pytest.approx(float(units), rel=1e-12)
        assert r.proceeds == pytest.approx(float(units * sold_at), abs=0.00501)
        if bought_on is None:
            assert (r.cost, r.gain, r.days_held) == (None, None, None)
        else:
            assert r.gain == pytest.approx(float(units * (sold_at - price[ticker, bought_on])), abs=0.00501)
            assert r.days_held == (sold_on - bought_on).days


def test_units_beyond_64_bits_and_members_over_many_ranges(spark):
    """Made-up trades of huge size in ranges and batches of few rows give the same units as a plain loop."""
    from coinfolio.sources.tables import MEMBERS_SCHEMA, PRICES_SCHEMA, TRADES_SCHEMA

    day, most = dt.datetime(2020, 1, 1), Decimal("9999999999.99999999")
    kinds = [("BUY", most)] * 30 + [("SELL", most)] * 35 + [("BUY", Decimal(3)), ("SELL", Decimal(5)), ("BUY", most)] * 5
    trades = [(i, m, "BTC", day.date(), side, q, None, day + dt.timedelta(minutes=i), day)
              for m in ("m1", "m2", "m3") for i, (side, q) in enumerate(kinds)]
    held, expected = Decimal(0), []
    for side, q in kinds:
        before, held = held, held + q if side == "BUY" else max(held - q, Decimal(0))
        expected.append((before, held, before - held if side == "SELL" else 0))
    tables = [spark.createDataFrame(rows, schema) for rows, schema in (
        (trades, TRADES_SCHEMA), ([(m, m, None) for m in ("m1", "m2", "m3")], MEMBERS_SCHEMA),
        ([("BTC", day.date(), Decimal(2), None, None, None, None)], PRICES_SCHEMA))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        matched = C.matched_trades(*tables, partitions=12)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = matched.orderBy("member_id", "part", "place").collect()
    assert [(r.held_before, r.held_after, r.sold) for r in found] == expected * 3
    # The units before a range come from one row of each range; the trades themselves aren't moved for it.
    plan = matched._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
