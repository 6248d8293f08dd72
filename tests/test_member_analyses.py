"""Cohorts, return correlation, strategy comparison and ledger repair against plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import correlation

import pytest

from coinfolio.plans import jobs
from coinfolio.plans import strategy_reports as sr
from coinfolio.plans import trade_reports as tr
from coinfolio.sources import load_ledger


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_cohort_retention(spark, folder):
    led = load_ledger(spark, folder)
    known = {r.member_id for r in led.members.collect()}
    months = defaultdict(set)
    for r in led.trades.select("member_id", "txn_date").collect():
        if r.member_id in known and r.txn_date:
            months[r.member_id].add(r.txn_date.year * 12 + r.txn_date.month - 1)
    latest, cohorts = max(max(m) for m in months.values()), defaultdict(list)
    for m in months.values():
        cohorts[min(m)].append(m)
    expected = {(first, k): (len(own), sum(first + k in m for m in own)) for first, own in cohorts.items()
                for k in range(latest - first + 1)}
    found = tr.member_cohort_retention(spark, folder).collect()
    assert {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_since): (r.cohort_size, r.active_members)
            for r in found} == expected
    assert len(found) == len(expected)
    assert all(abs(r.retention - 100 * r.active_members / r.cohort_size) <= 0.00501 for r in found)


def test_strategy_comparison(spark, folder):
    buys, active = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0])
    hold = {r.member_id: r.profitability for r in sr.all_member_hold_strategy(spark, folder).collect()}
    for r in sr.all_member_bull_strategy(spark, folder).collect():
        buys[r.member_id][0] += r.final_value or 0
        buys[r.member_id][1] += r.investment or 0
    for r in sr.member_id_scorecards(spark, folder).collect():
        active[r.member_id][0] += (r.portfolio_value or 0) + (r.revenue or 0) - (r.sales_fee or 0) - (r.purchase_fee or 0)
        active[r.member_id][1] += r.investment or 0
    found = sr.strategy_comparison(spark, folder).collect()
    assert sorted(r.member_id for r in found) == sorted({*hold, *buys, *active})
    for r in found:
        assert r.hold == hold.get(r.member_id)
        for value, (gain, paid) in ((r.buy_only, buys.get(r.member_id, (0, 0))), (r.active, active.get(r.member_id, (0, 0)))):
            assert value is None if not paid else abs(value - gain / paid) <= 0.00501
        known = {n: r[n] for n in ("active", "buy_only", "hold") if r[n] is not None}
        assert r.best == sorted(n for n, v in known.items() if v == max(known.values()))


def test_repaired_ledger(spark, folder):
    upper, lower = (str.maketrans("".join(a), "".join(b)) for a, b in (
        (map(chr, range(97, 123)), map(chr, range(65, 91))), (map(chr, range(65, 91)), map(chr, range(97, 123)))))
    clean = lambda s, table: None if s is None else s.strip(" \t\r\n").translate(table)
    rows, newest = set(), {}
    for r in load_ledger(spark, folder).trades.collect():
        row = (r.txn_id, clean(r.member_id, lower), clean(r.ticker, upper), r.txn_date, clean(r.txn_type, upper), *r[5:9])
        rows.add(row)
        newest[r.txn_id] = max(newest.get(r.txn_id, r.recorded_at), r.recorded_at)
    found = [tuple(r) for r in jobs.repaired_trades_table(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {r for r in rows if r[0] is None or r[8] == newest[r[0]]}
