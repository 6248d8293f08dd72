"""Bursts of trading and trades priced as prices arrive, against plain Python, in any order and with stops."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from coinfolio.sources.tables import PRICES_SCHEMA, TRADES_SCHEMA, read_prices, read_trades
from coinfolio.streaming import (
    bursts_table,
    compact_bursts,
    priced_trades_table,
    read_price_feed,
    read_trade_feed,
    run_to_end,
    start_priced_trades,
    start_trading_bursts,
)

from .ledger_builder import TRADES, trade_rows

HOUR = dt.timedelta(hours=1)


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder))


def _bursts(rows, pause=HOUR):
    """One pass over each member's distinct trades."""
    by_member = defaultdict(list)
    for r in set(map(tuple, rows)):
        if r[7] is not None:
            by_member[r[1]].append((r[7], r[2]))
    out = []
    for member, times in by_member.items():
        times.sort()
        runs = [[times[0]]]
        for before, now in zip(times, times[1:]):
            if now[0] - before[0] < pause:
                runs[-1].append(now)
            else:
                runs.append([now])
        out += [(member, r[0][0], r[-1][0], len(r), len({t for _, t in r})) for r in runs]
    return sorted(out)


def _at(txn_id, member, minutes, ticker="BTC"):
    """A made-up trade some minutes into 1969, so that times before 1970 are seen too."""
    base = trade_rows(TRADES)[0]
    when = dt.datetime(1969, 12, 31, 20) + dt.timedelta(minutes=minutes)
    return (txn_id, member, ticker, when.date(), *base[4:7], when, base[8])


def test_late_trades_join_bursts(spark, tmp_path):
    no_time = (*_at(9, "a", 0)[:7], None, _at(9, "a", 0)[8])
    arrivals = [[_at(1, "a", 0), _at(2, "a", 100), _at(3, "b", 0), _at(4, "b", 60), no_time],
                [_at(5, "a", 50, "ETH"), _at(1, "a", 0), _at(6, "b", 119.99), _at(7, "a", 600)]]
    landing, ckpt, table, rows = (str(tmp_path / x) for x in ("landing", "ckpt", "table", "rows"))
    for i, arrived in enumerate(arrivals):  # stopped after each arrival
        _land(spark, tmp_path / "landing" / str(i), arrived, TRADES_SCHEMA)
        run_to_end(start_trading_bursts(read_trade_feed(spark, landing + "/*"), ckpt, table, rows))
        expected = _bursts([r for a in arrivals[:i + 1] for r in a])
        assert sorted(map(tuple, bursts_table(spark, table).collect())) == expected
        compact_bursts(spark, table)
        assert sorted(map(tuple, bursts_table(spark, table).collect())) == expected
    assert ("a", _at(1, "a", 0)[7], _at(2, "a", 100)[7], 3, 2) in expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bursts_of_a_shuffled_feed(spark, data_root, tmp_path, name):
    trades = [tuple(r) for r in read_trades(spark, os.path.join(data_root, name)).select(*TRADES_SCHEMA.names).collect()]
    random.Random(3).shuffle(trades)
    for i in range(3):
        _land(spark, tmp_path / "landing" / str(i), trades[i::3], TRADES_SCHEMA)
    pause = dt.timedelta(days=2)
    run_to_end(start_trading_bursts(read_trade_feed(spark, str(tmp_path / "landing/*")), str(tmp_path / "ckpt"),
                                    str(tmp_path / "table"), str(tmp_path / "rows"), pause))
    assert sorted(map(tuple, bursts_table(spark, str(tmp_path / "table"), pause).collect())) == _bursts(trades, pause)


def _pairs(trades, prices):
    by_day = defaultdict(list)
    for r in prices:
        by_day[r[0], r[1]].append(r[2])
    return sorted((str((*t, p)) for t in trades for p in by_day[t[2], t[3]]))


@pytest.mark.parametrize("prices_first", [True, False])
def test_trades_and_prices_in_any_order(spark, data_root, tmp_path, prices_first):
    folder = os.path.join(data_root, "odd")
    feeds = {"trades": ([tuple(r) for r in read_trades(spark, folder).select(*TRADES_SCHEMA.names).collect()], TRADES_SCHEMA),
             "prices": ([tuple(r) for r in read_prices(spark, folder).select(*PRICES_SCHEMA.names).collect()], PRICES_SCHEMA)}
    for rows, _ in feeds.values():
        random.Random(5).shuffle(rows)
    for feed, (rows, schema) in feeds.items():  # both streams need a file to start from
        _land(spark, tmp_path / feed / "0", rows[:len(rows) // 2 if (feed == "prices") == prices_first else 1], schema)

    def run():
        run_to_end(start_priced_trades(
            read_trade_feed(spark, str(tmp_path / "trades/*")), read_price_feed(spark, str(tmp_path / "prices/*")),
            *[str(tmp_path / x) for x in ("ckpt", "priced", "seen-trades", "seen-prices")]))

    run()
    for feed, (rows, schema) in feeds.items():  # stopped before each arrival
        _land(spark, tmp_path / feed / "1", rows[len(rows) // 2 if (feed == "prices") == prices_first else 1:], schema)
        run()
    got = sorted(str(tuple(r)) for r in priced_trades_table(spark, str(tmp_path / "priced")).collect())
    assert got == _pairs(feeds["trades"][0], feeds["prices"][0])
    assert got
