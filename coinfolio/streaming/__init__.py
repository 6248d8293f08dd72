"""Incremental jobs over an arriving trade feed.

``jobs`` holds the Structured Streaming jobs (net positions, daily volume,
resent-row removal, scorecard refresh), ``bursts`` and ``pricing`` two more;
``change_log`` keeps their tables.  ``merges`` holds the idempotent batch merges
(holdings by arrival day, current trades by trade id).
"""

from .bursts import bursts_table, compact_bursts, start_trading_bursts
from .feed import read_price_feed, read_trade_feed, run_to_end
from .jobs import (
    clean_trades_table,
    compact_daily_volume,
    compact_net_positions,
    compact_scorecard_sums,
    daily_volume_table,
    net_positions_table,
    start_daily_ticker_volume,
    start_net_positions,
    start_scorecard_refresh,
    start_trade_dedup,
)
from .merges import (
    compact_current_trades,
    compact_holdings,
    current_trades,
    day_deltas,
    holdings_table,
    live_trades,
    merge_latest,
    processed_days,
    upsert_holdings,
)
from .pricing import priced_trades_table, start_priced_trades

__all__ = [
    "bursts_table", "clean_trades_table", "compact_bursts", "compact_current_trades", "compact_daily_volume", "compact_holdings",
    "compact_net_positions", "compact_scorecard_sums", "current_trades", "daily_volume_table", "day_deltas",
    "holdings_table", "live_trades", "merge_latest", "net_positions_table", "priced_trades_table", "processed_days",
    "read_price_feed", "read_trade_feed", "run_to_end", "start_daily_ticker_volume", "start_net_positions",
    "start_priced_trades", "start_scorecard_refresh", "start_trade_dedup", "start_trading_bursts", "upsert_holdings",
]
