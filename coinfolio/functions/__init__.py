"""Column-level building blocks shared by the operators."""

from .joins import bounded_broadcast
from .ledger import (
    BUY,
    SELL,
    as_date,
    in_year,
    is_side,
    month_start,
    on_day,
    side_qty,
    signed_qty,
    through_year,
)
from .money import (
    exact_mean2,
    fee_without_quantity,
    position_value,
    r2,
    ratio2,
    repeat,
    trade_fee,
    trade_value,
)

__all__ = [
    "BUY", "SELL", "as_date", "bounded_broadcast", "exact_mean2", "fee_without_quantity",
    "in_year", "is_side", "month_start", "on_day", "position_value", "r2", "ratio2",
    "repeat", "side_qty", "signed_qty", "through_year", "trade_fee", "trade_value",
]
