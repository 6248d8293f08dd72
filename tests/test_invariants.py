"""Invariants that hold whatever the data: repartitioning changes nothing,
net equals bought minus sold, running totals end at the net position, shares
add up to 100, and the one-trader scorecard agrees with the all-member one
when every trade is priced."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinfolio.functions.ledger import through_year
from coinfolio.operators import activity as A
from coinfolio.operators import portfolio as PF
from coinfolio.operators import strategies as S
from coinfolio.sources.tables import load_ledger

from .conftest import rows_match
from .ledger_builder import write_ledger


@pytest.fixture(scope="module")
def led(spark, data_root):
    return load_ledger(spark, os.path.join(data_root, "sf0.001"))


def test_repartitioning_changes_nothing(led):
    once = S.all_member_scorecards(led.trades, led.members, led.prices).collect()
    spread = S.all_member_scorecards(led.trades.repartition(13), led.members.repartition(5),
                                     led.prices.repartition(3)).collect()
    ok, why = rows_match(spread, once)
    assert ok, why


def test_net_is_bought_minus_sold_for_exact_sides(led):
    exact = led.trades.where(F.col("txn_type").isin("BUY", "SELL"))
    net = {(r.member_id, r.ticker): r.net_qty for r in
           PF.net_positions(exact, ["member_id", "ticker"]).collect()}
    sides = A.side_totals(exact, ["member_id", "ticker"]).collect()
    for r in sides:
        if net[(r.member_id, r.ticker)] is not None:
            assert net[(r.member_id, r.ticker)] == r.bought - r.sold


def test_last_running_total_is_the_net_position(led):
    flows = PF.yearly_flows(led.trades, led.members, led.prices)
    rows = PF.cumulative_holdings(flows).collect()
    final_year = {}
    for r in rows:
        k = (r.first_name, r.ticker)
        final_year[k] = max(final_year.get(k, r.txn_year), r.txn_year)
    # rows sharing the final year (several regions or prices) each carry a
    # running sum; the last of them in running order equals the total
    last = {}
    for r in rows:
        k = (r.first_name, r.ticker)
        if r.txn_year == final_year[k]:
            last.setdefault(k, []).append(r.cummulative_qty)
    direct = {(r.first_name, r.ticker): r.q for r in
              flows.groupBy("first_name", "ticker").agg(F.sum("adjusted_qty").alias("q")).collect()}
    assert last.keys() == direct.keys()
    for k, v in direct.items():
        if v is not None:
            assert v in last[k]


def test_shares_add_up_to_one_hundred(led):
    flows = PF.yearly_flows(led.trades, led.members, led.prices)
    valued = PF.flows_valued(flows, led.prices, 2018).where(F.col("region").isNotNull())
    values = PF.portfolio_value(valued, ["first_name", "region"])
    totals = values.groupBy("region").agg(F.sum("value").alias("t")).collect()
    exact = {r.region: r.t for r in totals}
    per_name = values.collect()
    for region, total in exact.items():
        if total:
            share = sum(Decimal(100) * r.value / total for r in per_name
                        if r.region == region and r.value is not None)
            assert abs(share - 100) < Decimal("1e-9")


def test_trader_scorecard_matches_all_members_when_all_priced(spark, tmp_path):
    folder = write_ledger(spark, str(tmp_path / "ledger"))
    led = load_ledger(spark, folder)
    people = S.members_named(led.members, "Eve")  # every one of Eve's trades is priced
    one = S.trader_scorecard(S.priced_trades(led.trades, people, led.prices), led.prices)
    one = {r.ticker: tuple(r[c] for c in S.SCORECARD_METRICS) for r in one.collect()}
    every = S.all_member_scorecards(led.trades, led.members, led.prices)
    every = {r.ticker: tuple(r[c] for c in S.SCORECARD_METRICS)
             for r in every.where(F.col("first_name") == "Eve").collect()}
    assert one == every and one


def test_through_year_bound_reaches_the_scan(spark, led):
    plan = led.trades.where(through_year("txn_date", 2020))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "LessThan(txn_date,2021-01-01)" in plan
