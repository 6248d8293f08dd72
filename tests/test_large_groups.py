"""Work on whole members is dealt to many tasks, and rows are moved no more often than needed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from coinfolio.operators import activity
from coinfolio.operators.portfolio import traded_value_subtotals
from coinfolio.sources.sinks import new_work_dir
from coinfolio.sources.tables import MEMBERS_SCHEMA, PRICES_SCHEMA, TRADES_SCHEMA
from coinfolio.streaming import change_log, upsert_holdings
from coinfolio.streaming.jobs import SIDE_ROWS, member_sums, rows_not_in

DAY = dt.date(2020, 1, 1)
NOON = dt.datetime(2020, 1, 1, 12)


@pytest.fixture(scope="module")
def ledger(spark):
    members = spark.createDataFrame([(f"m{i}", "Ann", "Europe" if i % 2 else None) for i in range(40)], MEMBERS_SCHEMA)
    prices = spark.createDataFrame([("BTC", DAY, Decimal(2), None, None, None, None)], PRICES_SCHEMA)
    trades = spark.createDataFrame([(i, f"m{i % 40}", "BTC", DAY, "BUY", Decimal(1), None, NOON, NOON) for i in range(80)], TRADES_SCHEMA)
    return members, prices, trades


def plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]


def test_members_are_dealt_to_all_shuffle_partitions(spark, ledger):
    members, _, trades = ledger
    n = spark.conf.get("spark.sql.shuffle.partitions")
    for report in (activity.activity_streaks(trades), activity.cohort_retention(trades, members)):
        assert f", {n}), REPARTITION_BY_NUM" in plan(report)


def test_subtotals_keep_members_in_place(ledger):
    members, prices, trades = ledger
    report = traded_value_subtotals(trades, members, prices)
    assert "Expand" not in plan(report)
    whole = report.where("region_total and ticker_total and year_total").first()
    assert (whole["trade_count"], whole["traders"], whole["bought_value"]) == (80, 40, 160.0)
    region = report.where("not region_total and region is null and ticker_total and year_total").first()
    assert (region["trade_count"], region["traders"]) == (40, 20)


def test_merge_parts_arrivals_by_their_number(spark, ledger, monkeypatch):
    monkeypatch.setattr("coinfolio.streaming.merges._ROWS_PER_TASK", 20)
    table = new_work_dir(spark, "many-parts")
    upsert_holdings(spark, ledger[2], table)
    assert len(spark.read.parquet(os.path.join(table, "deltas")).inputFiles()) > 3


def test_sorted_rows_are_stored_by_the_tasks_that_have_them(spark, ledger):
    table = new_work_dir(spark, "sorted")
    change_log.append(ledger[2].repartition(3), 0, table, sort_by=["recorded_at", "txn_id"])
    stored = change_log.read(spark, table, TRADES_SCHEMA)
    assert len(stored.inputFiles()) == 3 and stored.count() == 80


def test_repeats_are_found_by_moving_new_trades_once(spark, ledger):
    trades = ledger[2]
    new = rows_not_in(trades.union(trades), trades.where("txn_id < 30"))
    assert plan(new).count("Exchange hashpartitioning") == 1
    assert sorted(r["txn_id"] for r in new.collect()) == list(range(30, 80))


def test_scorecard_sums_are_moved_once(spark):
    stored = spark.createDataFrame([(f"m{i % 5}", "BTC", side, 1, Decimal(2), Decimal(3), Decimal(0), Decimal(2))
                                    for i in range(10) for side in ("buy", "sell")], SIDE_ROWS)
    sums = member_sums(stored)
    assert plan(sums).count("Exchange hashpartitioning") == 1
    assert {(r["buy_rows"], r["sell_qty"], r["net_qty"]) for r in sums.collect()} == {(2, Decimal(4), Decimal(0))}
