"""Reports on a ten-trade ledger against values worked out by hand.

Each expected value follows from the report definitions; edge-case variants
change one thing each (namesakes, a null side, a missing price, a sale that
makes a share negative, a tiny quantity, a repeated price row).
"""

from __future__ import annotations

import os

import pytest

from coinfolio.plans import member_reports as mr
from coinfolio.plans import portfolio_reports as pr
from coinfolio.plans import strategy_reports as sr
from coinfolio.plans import trade_reports as tr
from coinfolio.sources.tables import TRADES_SCHEMA

from .ledger_builder import MEMBERS, PRICES, TRADES, with_trade, write_ledger


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    return write_ledger(spark, str(tmp_path_factory.mktemp("base")))


def _variant(spark, tmp_path_factory, **tables):
    return write_ledger(spark, str(tmp_path_factory.mktemp("variant")), **tables)


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_name(spark, folder, name):
    """Hand-ledger reports use the same code with other member names."""
    from coinfolio.operators import strategies as S
    from coinfolio.sources.tables import load_ledger

    led = load_ledger(spark, folder)
    people = S.members_named(led.members, name)
    return led, people


def test_monthly_qty_pools_years(spark, base):
    assert rows(tr.txn_monthly_qty(spark, base)) == [(1, "BUY", 28.0), (6, "SELL", 10.0),
                                                    (12, "SELL", 2.0)]


def test_net_holding_and_sold_below(spark, base):
    assert rows(tr.member_net_holding(spark, base)) == [("m2", 10.0), ("m1", 9.0)]
    assert rows(tr.members_sold_below(spark, base)) == [("m1", 4.0)]


def test_buy_sell_ratio_nulls_last(spark, base):
    assert rows(tr.buy_sell_ratio(spark, base)) == [("m3", 4.0), ("m1", 2.36), ("m2", None)]


def test_peak_sell_month_keeps_ties(spark, base):
    import datetime as dt
    got = sorted(rows(tr.peak_sell_month(spark, base)))
    assert got == [("m1", dt.date(2019, 6, 1), 5.0), ("m1", dt.date(2020, 6, 1), 5.0),
                   ("m3", dt.date(2019, 12, 1), 2.0)]


def test_region_values_at_latest_price(spark, base):
    assert rows(pr.region_value_latest(spark, base)) == [("United States", 10.0, 800.0),
                                                        ("Australia", 6.0, 480.0)]
    assert rows(pr.region_avg_value_latest(spark, base)) == [("United States", 800.0, 400.0),
                                                            ("Australia", 480.0, 240.0)]


def test_cumulative_holdings_skip_quiet_years(spark, base):
    got = [(y, q) for n, _, y, t, _, q in rows(pr.cumulative_holdings(spark, base))
           if n == "Ada" and t == "BTC"]
    assert sorted(got) == [(2017, 10.0), (2018, 12.0), (2020, 8.0)]


def test_year_end_valuations(spark, base):
    assert rows(pr.member_value_year_end(spark, base)) == [("Ben", 5000.0), ("Ada", 4500.0),
                                                          ("Eve", 300.0)]
    assert rows(pr.region_value_year_end(spark, base)) == [("United States", 7050.0),
                                                          ("Australia", 180.0)]
    assert rows(pr.member_region_share(spark, base)) == [
        ("United States", "Ada", 3600.0, 58.33), ("United States", "Ben", 3600.0, 41.67),
        ("Australia", "Eve", 120.0, 100.0)]


def test_rank_matrix_zero_for_no_activity(spark, base):
    got = {(r, n): v[:4] for r, n, *v in rows(pr.regional_rank_matrix(spark, base))}
    assert got[("United States", "Ada")] == [1, 1, 0, 1]
    assert got[("United States", "Ben")] == [1, 0, 0, 0]
    assert got[("Australia", "Eve")] == [0, 0, 0, 0]


def test_hold_and_bull_strategies(spark, base):
    from coinfolio.operators import strategies as S

    led, people = by_name(spark, base, "Ada")
    trades = S.attach_members(led.trades, people.select("member_id", "first_name"))
    hold = rows(S.hold_strategy(trades, led.prices, "first_name"))
    assert hold == [("Ada", 1200.0, 12.0, 11600.0, 9.67)]
    bull = {t: v for _, t, *v in rows(S.bull_strategy(trades, led.prices, "first_name"))}
    assert bull["BTC"] == [1300.0, 2.5, 12000.0, 9.23, 108.33]


ADA_BTC_PRICED = [6.14, 7.36, 8.0, 8000.0, 1300.0, 1600.0, 12.0, 4.0, 2, 1, 13.0, 16.0,
                  108.33, 400.0, 6.5, 4.0]


def test_trader_scorecard_counts_priced_trades_only(spark, base):
    from coinfolio.operators import strategies as S

    led, people = by_name(spark, base, "Ada")
    priced = S.priced_trades(led.trades, people, led.prices)
    cards = S.trader_scorecard(priced, led.prices).select("ticker", *S.SCORECARD_METRICS)
    got = {t: list(v) for t, *v in rows(cards)}
    assert got["BTC"] == ADA_BTC_PRICED


def test_all_member_scorecard(spark, base):
    got = {(n, t): v for n, _, t, *v in rows(sr.all_trader_scorecards(spark, base))}
    assert got[("Ada", "BTC")] == [6.91, 8.13, 9.0, 9000.0] + ADA_BTC_PRICED[4:]
    ben = got[("Ben", "BTC")]
    assert ben[0] == 10.0 and ben[1] == 10.0  # 9.995 rounds half away from zero
    assert ben[13] is None and ben[15] is None  # nothing sold: no selling averages


def test_namesakes_merge_and_repeat(spark, tmp_path_factory):
    members = [("m2", "Ada", "United States") if m[0] == "m2" else m for m in MEMBERS]
    folder = _variant(spark, tmp_path_factory, members=members)
    assert rows(pr.top_holders(spark, folder)) == [("Ada", 19.0)]
    ada_btc = [r for r in rows(sr.all_trader_scorecards(spark, folder)) if r[:3] ==
               ("Ada", "United States", "BTC")]
    assert len(ada_btc) == 2 and ada_btc[0] == ada_btc[1]


def test_null_side_counts_as_sale_in_net_only(spark, tmp_path_factory):
    folder = _variant(spark, tmp_path_factory, trades=with_trade(TRADES, 3, side=None))
    assert dict(rows(tr.member_net_holding(spark, folder)))["m1"] == 5.0
    pivot = {m: v for m, *v in rows(tr.member_side_pivot(spark, folder))}
    assert pivot["m1"][:2] == [11.0, 4.0]


def test_missing_year_end_price_drops_flows(spark, tmp_path_factory):
    prices = [p for p in PRICES if not (p[0] == "BTC" and p[1] == "2018-12-31")]
    folder = _variant(spark, tmp_path_factory, prices=prices)
    assert dict(rows(pr.member_value_year_end(spark, folder)))["Ada"] == 3500.0


def test_hold_keeps_tied_first_trades(spark, tmp_path_factory):
    extra = TRADES + [(11, "m1", "BTC", "2017-01-01", "SELL", "1", "1.00", "09:00")]
    folder = _variant(spark, tmp_path_factory, trades=extra)
    from coinfolio.operators import strategies as S

    led, people = by_name(spark, folder, "Ada")
    trades = S.attach_members(led.trades, people.select("member_id", "first_name"))
    assert rows(S.hold_strategy(trades, led.prices, "first_name"))[0][1] == 1300.0


def test_rounded_totals_divide(spark, tmp_path_factory):
    folder = _variant(spark, tmp_path_factory, trades=with_trade(TRADES, 8, qty="0.014"))
    got = {(n, t): v for n, _, t, *v in rows(sr.all_trader_scorecards(spark, folder))}
    assert got[("Ben", "BTC")][12] == 140.0  # 1.40 / 0.01 from rounded totals
    from coinfolio.operators import strategies as S

    led, people = by_name(spark, folder, "Ben")
    trades = S.attach_members(led.trades, people.select("member_id", "first_name"))
    bull = {t: v for _, t, *v in rows(S.bull_strategy(trades, led.prices, "first_name"))}
    assert bull["BTC"][4] == 100.0  # unrounded 1.4 / 0.014


def test_missing_end_price_drops_ticker(spark, tmp_path_factory):
    prices = [p for p in PRICES if not (p[0] == "ETH" and p[1] == "2021-08-29")]
    folder = _variant(spark, tmp_path_factory, prices=prices)
    assert {r[2] for r in rows(sr.all_trader_scorecards(spark, folder))} == {"BTC"}
    assert rows(pr.region_value_latest(spark, folder))[0] == ("United States", 10.0, 500.0)


def test_null_region_is_its_own_group(spark, tmp_path_factory):
    members = [("m5", "Zed", None) if m[0] == "m5" else m for m in MEMBERS]
    folder = _variant(spark, tmp_path_factory, members=members)
    assert rows(mr.members_count_outside_regions(spark, folder)) == [(0,)]
    assert dict(rows(mr.members_home_vs_other(spark, folder)))[None] == 1


def test_negative_positions_give_shares_outside_range(spark, tmp_path_factory):
    folder = _variant(spark, tmp_path_factory, trades=with_trade(TRADES, 8, side="SELL"))
    got = {n: c for _, n, _, c in rows(pr.member_region_share(spark, folder))}
    assert got["Ada"] == 350.0 and got["Ben"] == -250.0


def test_monthly_holdings_carry_through_quiet_months(spark, base):
    import datetime as dt
    got = {m: (h, v) for mid, t, m, _, h, _, v in rows(pr.monthly_holdings_value(spark, base))
           if mid == "m1" and t == "BTC"}
    assert got == {dt.date(2017, 1, 1): (10.0, 1000.0), dt.date(2017, 12, 1): (10.0, 2000.0),
                   dt.date(2018, 12, 1): (12.0, 1800.0), dt.date(2019, 12, 1): (12.0, 3600.0),
                   dt.date(2020, 6, 1): (8.0, 3200.0), dt.date(2020, 12, 1): (8.0, 4000.0),
                   dt.date(2021, 8, 1): (9.0, 9000.0)}


def test_activity_streaks(spark, tmp_path_factory):
    import datetime as dt
    extra = TRADES + [(11, "m2", "BTC", "2017-01-02", "BUY", "1", "0.50", "10:00"),
                      (12, "m2", "BTC", "2017-01-03", "BUY", "1", "0.50", "10:00"),
                      (13, "m2", "ETH", "2017-01-03", "BUY", "1", "0.50", "11:00")]
    folder = _variant(spark, tmp_path_factory, trades=extra)
    got = {m: v for m, *v in rows(tr.member_activity_streaks(spark, folder))}
    assert got["m2"] == [3, 3, dt.date(2017, 1, 1), dt.date(2017, 1, 3)]
    assert got["m1"] == [5, 1, dt.date(2017, 1, 1), dt.date(2017, 1, 1)]  # five distinct days


def test_session_tables_are_snapshots(spark, tmp_path_factory):
    from coinfolio.plans import jobs

    folder = _variant(spark, tmp_path_factory)
    jobs.register_year_end_tables(spark, folder)
    got = spark.sql("SELECT sum(adjusted_qty * price) FROM yearly_net_flows "
                    "WHERE txn_year = 2017").collect()[0][0]
    assert got == 10 * 200 + 20 * 20 + 10 * 200 + 8 * 20
    jobs.register_year_end_tables(spark, folder)
    jobs.drop_year_end_tables(spark)
    assert not spark.catalog.tableExists("yearly_net_flows")
    jobs.drop_year_end_tables(spark)


def test_jobs_write_tables(spark, tmp_path_factory, base):
    from coinfolio.plans import jobs
    from coinfolio.sources import committed_folders, read_latest

    out = str(tmp_path_factory.mktemp("out"))
    jobs.build_year_end_tables(spark, base, out)
    jobs.build_year_end_tables(spark, base, out)  # a rerun replaces the tables
    runs = committed_folders(spark, os.path.join(out, "year_end_prices", "run=*"))
    assert len(runs) == 2  # the first run is kept; readers take the newest
    assert read_latest(spark, os.path.join(out, "year_end_prices")).count() == 8
    jobs.quarantine_trades(spark, base, os.path.join(out, "checked"))
    clean, held = jobs.checked_trades(spark, os.path.join(out, "checked"))
    assert [(r.txn_id, list(r.reasons)) for r in held.collect()] == [(7, ["unpriced"])]
    assert clean.count() == 9 and clean.columns == [f.name for f in TRADES_SCHEMA]
    nothing = _variant(spark, tmp_path_factory, trades=[])
    jobs.quarantine_trades(spark, nothing, os.path.join(out, "checked"))
    assert [part.count() for part in jobs.checked_trades(spark, os.path.join(out, "checked"))] == [0, 0]
    jobs.write_scorecards(spark, base, os.path.join(out, "scorecards"))
    assert read_latest(spark, os.path.join(out, "scorecards")).count() == 4  # Ada x2, Ben, Eve


def test_monthly_fees_by_region(spark, base):
    import datetime as dt
    got = {(r, m): v for r, m, *v in rows(sr.monthly_fees_by_region(spark, base))}
    assert got[("United States", dt.date(2017, 1, 1))] == [3, 2200.0, 17.0, 0.77]
    assert got[("Australia", dt.date(2019, 12, 1))] == [1, 60.0, 0.3, 0.5]


def test_fee_rate_keeps_all_decimals(spark, tmp_path_factory):
    # Fees of 0.50 and 0.51 percent on equal values: 0.505 percent exactly, which rounds up.
    trades = [(1, "m1", "BTC", "2017-01-01", "BUY", "0.00000001", "0.50", "09:00"),
              (2, "m1", "BTC", "2017-01-01", "BUY", "0.00000001", "0.51", "10:00")]
    folder = _variant(spark, tmp_path_factory, trades=trades)
    assert [r[-1] for r in rows(sr.monthly_fees_by_region(spark, folder))] == [0.51]


def test_every_declared_price_is_valued(spark, tmp_path_factory):
    prices = [(t, d, 200_000_000_000.25 if (t, d) == ("BTC", "2021-08-29") else p, o, h) for t, d, p, o, h in PRICES]
    folder = _variant(spark, tmp_path_factory, prices=prices)
    got = {(m, t): v for m, t, *_, v in rows(pr.holdings_as_of(spark, folder))}
    assert got[("m2", "BTC")] == 2_000_000_000_002.5


def test_by_member_id_namesakes_stay_apart(spark, tmp_path_factory):
    members = [("m2", "Ada", "United States") if m[0] == "m2" else m for m in MEMBERS]
    folder = _variant(spark, tmp_path_factory, members=members)
    got = {(r.member_id, r.ticker): (r.purchase_qty, r.final_holdings, r.portfolio_value)
           for r in sr.member_id_scorecards(spark, folder).collect()}
    assert got[("m1", "BTC")] == (12.0, 9.0, 9000.0)
    assert got[("m2", "BTC")] == (10.0, 10.0, 10000.0)


def test_year_end_flows_and_holdings(spark, base):
    flows = {(n, t, y): q for n, _, y, t, _, q in rows(pr.yearly_net_flows(spark, base).select(
        "first_name", "region", "txn_year", "ticker", "price", "adjusted_qty"))}
    assert flows == {("Ada", "BTC", 2017): 10.0, ("Ada", "BTC", 2018): 2.0, ("Ada", "BTC", 2020): -4.0,
                     ("Ada", "ETH", 2017): 20.0, ("Ada", "ETH", 2019): -5.0, ("Ada", "ETH", 2020): -5.0,
                     ("Ben", "BTC", 2017): 10.0, ("Eve", "ETH", 2017): 8.0, ("Eve", "ETH", 2019): -2.0}
    held = {(r.member_id, r.ticker, r.year): (r.holding, r.value) for r in pr.year_end_holdings_value(spark, base).collect()}
    assert held[("m1", "BTC", 2019)] == (12.0, 3600.0)  # carried through a quiet year
    assert held[("m3", "ETH", 2020)] == (6.0, 300.0)
    assert {r[:4] for r in rows(pr.member_region_share_by_ticker(spark, base))} == {
        ("United States", "Ada", "BTC", 50.0), ("United States", "Ben", "BTC", 50.0),
        ("United States", "Ada", "ETH", 100.0), ("Australia", "Eve", "ETH", 100.0)}


def test_previews_and_promised_orders(spark, base):
    assert len(rows(mr.members_preview(spark, base))) == 5
    assert [r[1] for r in rows(mr.members_first_by_name(spark, base))] == ["Ada", "Ben", "Eve"]
    assert [r[0] for r in rows(mr.regions_distinct(spark, base))] == ["United States", "India", "Australia"]


def test_reports_that_build_tables(spark, base):
    from coinfolio.plans import jobs

    assert jobs.scorecard_table(spark, base).count() == 4
    assert jobs.year_end_price_table(spark, base).count() == 8
    assert jobs.yearly_flow_table(spark, base).count() == jobs.running_holdings_table(spark, base).count() == 9
    assert rows(jobs.priced_trade_table(spark, base)) == []  # nobody here has the reported name
    assert [r.txn_id for r in jobs.quarantine_table(spark, base).collect()] == [7]
    assert jobs.current_trades_table(spark, base).count() == len(TRADES)
