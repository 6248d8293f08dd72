"""Incremental jobs: final tables equal batch results however the feed is split,
restarts resume without double counting, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinfolio.operators.portfolio import net_positions
from coinfolio.operators.quality import latest_versions
from coinfolio.plans import strategy_reports as sr
from coinfolio.sources import committed_folders, read_latest, write_table
from coinfolio.sources.tables import TRADES_SCHEMA, load_ledger, read_trades
from coinfolio.streaming import (
    change_log,
    clean_trades_table,
    compact_daily_volume,
    compact_holdings,
    compact_net_positions,
    compact_scorecard_sums,
    compaction,
    current_trades,
    daily_volume_table,
    holdings_table,
    live_trades,
    merge_latest,
    net_positions_table,
    processed_days,
    read_trade_feed,
    run_to_end,
    start_daily_ticker_volume,
    start_net_positions,
    start_scorecard_refresh,
    start_trade_dedup,
    upsert_holdings,
)

from .conftest import rows_match
from .ledger_builder import TRADES, trade_rows, write_ledger


def _changed(row, txn_id, **changes):
    """A made-up trade like ``row`` with other values."""
    names = TRADES_SCHEMA.names
    return tuple({**dict(zip(names, row)), "txn_id": txn_id, **changes}[n] for n in names)


def _feed_rows():
    """Trades in four arrivals: late, early-dated, out-of-order and resent rows among them."""
    rows = trade_rows(TRADES)
    first = rows[0]
    late = _changed(first, 90, recorded_at=first[8] + dt.timedelta(days=60))
    ahead = _changed(first, 91, txn_date=first[3] + dt.timedelta(days=5000))
    early = _changed(first, 92, recorded_at=first[8] - dt.timedelta(days=400))
    no_values = _changed(first, None, txn_type=None, quantity=None, txn_time=None)
    return [[first, ahead, first], rows[5:], [*rows[:5], late, early, no_values], [first, ahead, no_values, rows[7]]]


def _land(spark, landing, arrivals, start=0):
    """One landing file for each arrival; all but the first are dated weeks back."""
    for i, rows in enumerate(arrivals, start):
        folder = os.path.join(landing, f"{i:04d}")
        spark.createDataFrame(rows, TRADES_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            when = dt.datetime.now().timestamp() - (i > 0) * (20 + i) * 86_400
            os.utime(os.path.join(folder, name), (when, when))


JOBS = {
    "positions": (start_net_positions, net_positions_table, compact_net_positions),
    "volume": (start_daily_ticker_volume, daily_volume_table, compact_daily_volume),
    "clean": (start_trade_dedup, clean_trades_table, None),
}


def _expected(name, trades):
    if name == "clean":
        return trades.distinct()
    if name == "volume":
        return (trades.where(F.col("txn_type").isin("BUY", "SELL")).groupBy("ticker", "txn_date", "txn_type")
                .agg(F.count("*"), F.sum("quantity").cast("double")))
    return (trades.groupBy("member_id", "ticker").agg(F.count("*").alias("n"), F.max("recorded_at").alias("last"))
            .join(net_positions(trades, ["member_id", "ticker"]), ["member_id", "ticker"])
            .select("member_id", "ticker", F.col("net_qty").cast("double"), "n", "last"))


@pytest.mark.parametrize("name", JOBS)
def test_every_row_counts_once_across_restarts(spark, tmp_path, name):
    start, table_of, compact = JOBS[name]
    landing, ckpt, table = (str(tmp_path / x) for x in ("landing", "ckpt", "table"))
    arrivals = _feed_rows()
    for i, rows in enumerate(arrivals):  # a restart before each arrival
        _land(spark, landing, [rows], i)
        run_to_end(start(read_trade_feed(spark, landing + "/*"), ckpt, table))
        if compact and i == 1:
            compact(spark, table)
    seen = spark.createDataFrame([r for rows in arrivals for r in rows], TRADES_SCHEMA)
    ok, why = rows_match(table_of(spark, table).collect(), _expected(name, seen).collect())
    assert ok, why


def test_scorecard_refresh_equals_batch_scorecard_after_restart(spark, tmp_path):
    led = load_ledger(spark, write_ledger(spark, str(tmp_path / "ledger")))
    rows = [tuple(r) for r in led.trades.collect()]
    landing, ckpt, table, sums = (str(tmp_path / x) for x in ("landing", "ckpt", "table", "sums"))
    for i, arrived in enumerate([rows[::2], rows[1::2]]):
        _land(spark, landing, [arrived], i)
        run_to_end(start_scorecard_refresh(read_trade_feed(spark, landing + "/*"), led.members, led.prices, ckpt, table, sums))
        compact_scorecard_sums(spark, sums)
    ok, why = rows_match(read_latest(spark, table).collect(),
                         sr.all_trader_scorecards(spark, str(tmp_path / "ledger")).collect())
    assert ok, why


def test_repeated_and_unfinished_batches_and_compaction(spark, tmp_path):
    table = str(tmp_path / "log")
    schema = spark.createDataFrame([("a", 1)], "k string, n long").schema
    rows = lambda *n: spark.createDataFrame([("a", x) for x in n], schema)
    total = lambda: change_log.read(spark, table, schema).agg(F.sum("n")).first()[0]
    fold = lambda stored: stored.groupBy("k").agg(F.sum("n").alias("n"))
    assert total() is None
    change_log.compact(spark, table, schema, fold)
    change_log.append(rows(1), 0, table)
    change_log.append(rows(2, 3), 1, table)
    change_log.append(rows(2, 3), 1, table)  # repeated after a stop
    assert total() == 6

    def unfinished(kind, last):  # a stopped write: files without the marker
        folder = tmp_path / "log" / f"kind={kind}" / f"last={last}" / "attempt=99999999999999999999-x"
        source = committed_folders(spark, os.path.join(table, "kind=batch", "last=1", "attempt=*"))[0]
        shutil.copytree(source.removeprefix("file:"), folder)
        (folder / "_SUCCESS").rename(tmp_path / f"{kind}-marker")

    unfinished("batch", 2)
    unfinished("base", 1)
    assert total() == 6
    for _ in range(2):
        change_log.compact(spark, table, schema, fold)
        assert total() == 6
        assert change_log.read(spark, table, schema).count() == 1
    assert len(committed_folders(spark, os.path.join(table, "kind=base", "last=*", "attempt=*"))) == 1
    change_log.append(rows(4), 2, table)
    assert total() == 10


def test_readers_skip_unfinished_runs_and_versions(spark, tmp_path):
    trades = spark.createDataFrame(trade_rows(TRADES), TRADES_SCHEMA)
    runs, versions = str(tmp_path / "runs"), str(tmp_path / "versions")
    write_table(trades, runs)
    merge_latest(spark, trades, versions)
    for folder in (tmp_path / "runs" / "run=99999999999999999999-x", tmp_path / "versions" / "version=2"):
        trades.limit(1).write.parquet(str(folder))
        (folder / "_SUCCESS").rename(tmp_path / f"{folder.name}-marker")
    assert read_latest(spark, runs).count() == len(TRADES)
    assert current_trades(spark, versions).count() == len(TRADES)
    merge_latest(spark, trades.limit(3), versions)
    assert current_trades(spark, versions).count() == len(TRADES)


def test_holdings_upsert_is_idempotent_and_resumable(spark, data_root, tmp_path):
    trades = read_trades(spark, os.path.join(data_root, "sf0.001"))
    table = str(tmp_path / "holdings")
    cut = dt.datetime(2019, 6, 1)
    first = upsert_holdings(spark, trades.where(F.col("recorded_at") < cut), table)
    assert first and max(first) < cut.date()
    upsert_holdings(spark, trades, table)
    once = holdings_table(spark, table).collect()
    replayed = upsert_holdings(spark, trades.where(F.col("recorded_at") < cut), table, replay=True)
    assert replayed == first
    for _ in range(2):
        ok, why = rows_match(holdings_table(spark, table).collect(), once)
        assert ok, why
        compact_holdings(spark, table)
    assert upsert_holdings(spark, trades.where(F.col("recorded_at") < cut), table, replay=True) == []
    ok, why = rows_match(holdings_table(spark, table).collect(), once)
    assert ok, why
    assert len(processed_days(spark, table)) == trades.select(
        F.to_date("recorded_at")).distinct().count()


def test_rest_of_a_day_is_merged_later(spark, tmp_path):
    row = trade_rows(TRADES)[0]
    evening = _changed(row, 90, recorded_at=row[8] + dt.timedelta(hours=9))
    table = str(tmp_path / "holdings")
    for arrived in ([row], [row, evening]):
        upsert_holdings(spark, spark.createDataFrame(arrived, TRADES_SCHEMA), table)
    assert [r.bought_qty for r in holdings_table(spark, table).collect()] == [20.0]


def test_latest_version_merge_ignores_older_arrivals(spark, data_root, tmp_path):
    trades = read_trades(spark, os.path.join(data_root, "sf0.001"))
    table = str(tmp_path / "current")
    newer = trades.where(F.col("recorded_at") >= dt.datetime(2019, 1, 1))
    older = trades.where(F.col("recorded_at") < dt.datetime(2019, 1, 1))
    merge_latest(spark, newer, table)
    merge_latest(spark, older, table)
    merge_latest(spark, older, table)
    got = current_trades(spark, table)
    expected = latest_versions(trades)
    key = ["txn_id", "recorded_at"]
    ok, why = rows_match(got.select(*key).collect(), expected.select(*key).collect())
    assert ok, why


def test_arrivals_at_the_moment_of_the_last_one_merge_after_compaction(spark, tmp_path):
    """Rows up to the compaction are not added again, and others that arrived in the same instant are."""
    first = trade_rows(TRADES)[0]
    same = _changed(first, 90, txn_type="SELL")
    later = _changed(first, 91, recorded_at=first[8] + dt.timedelta(hours=9))
    next_day = _changed(first, 92, recorded_at=first[8] + dt.timedelta(days=1))
    table, totals = str(tmp_path / "holdings"), []
    for arrived in ([first], [first], [first, same], [first, same, later], [first, same, later, next_day], [next_day]):
        upsert_holdings(spark, spark.createDataFrame(arrived, TRADES_SCHEMA), table)
        for _ in range(2):
            totals.append(tuple(holdings_table(spark, table).select("bought_qty", "sold_qty").first()))
            compact_holdings(spark, table)
    assert totals[::2] == totals[1::2] == [(10, 0), (10, 0), (10, 10), (20, 10), (30, 10), (30, 10)]


def test_compaction_keeps_current_rows_only_and_removes_only_its_own_folders(spark, tmp_path):
    trades = spark.createDataFrame(trade_rows(TRADES), TRADES_SCHEMA)
    foreign, versions, holdings = tmp_path / "versions" / "version=1", str(tmp_path / "versions"), str(tmp_path / "holdings")
    trades.limit(3).write.parquet(str(foreign))  # written by someone else
    for _ in range(2):
        merge_latest(spark, trades, versions)
        upsert_holdings(spark, trades, holdings, replay=True)
    before = holdings_table(spark, holdings).collect()
    tables = {"current": (compaction.CURRENT_TRADES, versions), "holdings": (compaction.HOLDINGS, holdings)}
    held = len(before)
    sizes = [{r[0]: r[1:] for r in compaction.compact_tables(spark, tables).collect()} for _ in range(2)]
    assert sizes[0]["current"] == (2 * len(TRADES) + 3, len(TRADES) + 3) and sizes[1]["current"] == (len(TRADES) + 3,) * 2
    assert sizes[0]["holdings"][0] > held and sizes[0]["holdings"][1] == held and sizes[1]["holdings"] == (held, held)
    assert foreign.exists() and current_trades(spark, versions).count() == len(TRADES)
    ok, why = rows_match(holdings_table(spark, holdings).collect(), before)
    assert ok, why


def test_merges_move_no_arrivals_and_only_repeated_trades_are_moved_later(spark, tmp_path, monkeypatch):
    """The rows of ids that came once are read in place, whether repeated ids are few or too many to send to every task."""
    first, *others = trade_rows(TRADES)
    newer = _changed(first, first[0], recorded_at=first[8] + dt.timedelta(days=1), quantity=Decimal(7))
    table = str(tmp_path / "current")
    merge_latest(spark, spark.createDataFrame([first, newer, newer, *others, _changed(first, None)], TRADES_SCHEMA).repartition(5), table)
    assert len(spark.read.parquet(*live_trades(spark, table)).inputFiles()) > 1  # written by the tasks that had the rows
    few = current_trades(spark, table)
    assert "Join" in few._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr("coinfolio.streaming.merges._MOST_REPEATED", 0)
    for found in (few, current_trades(spark, table)):
        assert sorted(tuple(r) for r in found.collect()) == sorted([newer, *others])


def test_merges_write_arrivals_only_and_go_on_after_compaction(spark, tmp_path):
    """Three versions of one trade, merged out of order around a compaction that first stops halfway."""
    first = trade_rows(TRADES)[0]
    second, third = (_changed(first, first[0], recorded_at=first[8] + dt.timedelta(days=d), quantity=Decimal(d)) for d in (1, 2))
    table, merge = str(tmp_path / "current"), lambda *rows: merge_latest(spark, spark.createDataFrame(rows, TRADES_SCHEMA), table)
    quantity = lambda: {r.txn_id: int(r.quantity) for r in current_trades(spark, table).collect()}
    merge(*trade_rows(TRADES))
    merge(second)
    assert sorted(spark.read.parquet(f).count() for f in live_trades(spark, table)) == [1, len(TRADES)]
    before = quantity()
    assert before[first[0]] == 1 and len(before) == len(TRADES)
    spark.createDataFrame([third], TRADES_SCHEMA).write.parquet(os.path.join(table, "version=1"))
    (tmp_path / "current" / "version=1" / "_SUCCESS").rename(tmp_path / "marker")  # a stopped compaction
    assert quantity() == before
    for _ in range(2):
        assert compaction.compact_table(spark, compaction.CURRENT_TRADES, table)[1] == len(TRADES)
        assert quantity() == before and len(live_trades(spark, table)) == 1
    merge(first)
    assert quantity() == before
    merge(third)
    assert quantity() == before | {first[0]: 2}
