"""Plan shape (no Python evaluation, no cartesian product, pushed filters) and
accuracy of the approximate reports against exact values."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from coinfolio.plans import portfolio_reports as pr
from coinfolio.plans import strategy_reports as sr
from coinfolio.plans import trade_reports as tr
from coinfolio.sources.tables import read_trades


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("report", [
    sr.all_trader_scorecards, sr.member_id_scorecards, sr.hold_strategy, sr.bull_strategy,
    pr.top_holders_by_ticker, pr.member_region_share, pr.regional_rank_matrix,
    pr.year_end_holdings_value, tr.trade_quarantine, tr.peak_trade_month,
])
def test_plans_stay_in_the_jvm(spark, sf, report):
    plan = _plan(report(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scorecard_scans_trades_once_without_shuffling_raw_rows(spark, sf):
    plan = _plan(sr.all_trader_scorecards(spark, sf))
    assert plan.count("trades.parquet") == 1
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(tr.member_net_holding(spark, sf))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "recorded_at" not in read_schema and "percentage_fee" not in read_schema


def test_distinct_traders_within_ten_percent(spark, sf):
    est = {(r[0], r[1]): r[2] for r in tr.approx_distinct_traders(spark, sf).collect()}
    t = read_trades(spark, sf)
    exact = {(r[0], r[1]): r[2] for r in t.groupBy(
        "ticker", F.trunc("txn_date", "month")).agg(F.count_distinct("member_id")).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.1 * v


def test_quantiles_within_rank_error(spark, sf):
    got = tr.approx_trade_size_quantiles(spark, sf).collect()
    t = read_trades(spark, sf).where(F.col("txn_type").isin("BUY", "SELL")
                                     & F.col("quantity").isNotNull())
    for ticker, side, n, q50, q90, q99 in got:
        values = sorted(float(r[0]) for r in t.where(
            (F.col("ticker") == ticker) & (F.col("txn_type") == side)).select("quantity").collect())
        assert n == len(values)
        for p, q in ((0.5, q50), (0.9, q90), (0.99, q99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{q} is not a value of the group"
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_traders_cover_every_one_percent_member(spark, sf):
    got = {(r[0], r[1]): r[2] for r in tr.approx_heavy_traders(spark, sf).collect()}
    t = read_trades(spark, sf)
    totals = {r[0]: r[1] for r in t.groupBy("ticker").count().collect()}
    for ticker, member, n in t.groupBy("ticker", "member_id").count().collect():
        share = 100.0 * n / totals[ticker]
        if share >= 1:
            assert abs(got[(ticker, member)] - share) <= 0.1 * share
        elif share < 0.9:
            assert (ticker, member) not in got


@pytest.mark.parametrize("report,n,table", [(tr.trades_preview, 10, "trades"),
                                            ])
def test_previews_return_table_rows(spark, sf, report, n, table):
    from collections import Counter

    got = Counter(tuple(r) for r in report(spark, sf).collect())
    every = Counter(tuple(r) for r in spark.read.parquet(f"{sf}/{table}.parquet").collect())
    assert sum(got.values()) == n
    assert all(every[row] >= k for row, k in got.items())
