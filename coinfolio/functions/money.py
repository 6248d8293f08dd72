"""Exact money arithmetic on Spark decimals.

Every report rounds an *exact* decimal half away from zero to two places and
publishes it as a double.  Spark's decimal rules make that easy to get wrong:

* a product whose precision would exceed 38 digits silently drops scale, and
* ``a / b`` on wide decimals keeps only 6 fractional digits and rounds them, so
  1.0049996 becomes 1.005000 and then 1.01 instead of 1.00.

The helpers below therefore cast operands to bounded types whose products stay
exact, and divide with integer ``div`` on scaled operands.  The bounds are
documented next to each type; ANSI mode turns an overflow into an error rather
than a wrong answer.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared ledger types.
QTY = "decimal(18,8)"  # units of an asset
PRICE = "decimal(18,2)"  # price of one unit
FEE_PCT = "decimal(5,2)"  # fee in percent; 0.30 means 0.3 %

# Bounded working types (int digits = precision - scale).
VALUE = "decimal(28,10)"  # quantity x price of one trade, below 1e18
QTY_SUM = "decimal(24,8)"  # a summed position, below 1e16 units
PRICE_BOUNDED = "decimal(13,2)"  # a price that multiplies a summed position at once, below 1e11
RATIO_OPERAND = "decimal(30,10)"  # numerator or denominator of a ratio, below 1e20
COUNT_FACTOR = "decimal(5,0)"  # repeat count of identical price rows



def _hundredth() -> Column:
    return F.lit(Decimal("0.01"))


def r2(x: Column) -> Column:
    """Round an exact decimal half away from zero to 2 places, as a double."""
    return F.round(x, 2).cast("double")


def trade_value(qty: Column, price: Column) -> Column:
    """Exact quantity x price of one trade, as ``decimal(28,10)``."""
    return (qty.cast(QTY) * price.cast(PRICE)).cast(VALUE)


def trade_fee(qty: Column, price: Column, fee_pct: Column) -> Column:
    """Exact quantity x price x fee / 100 of one trade, as ``decimal(37,14)``."""
    return trade_value(qty, price) * fee_pct.cast(FEE_PCT) * _hundredth()


def fee_without_quantity(price: Column, fee_pct: Column) -> Column:
    """Exact price x fee / 100, the buy-only strategy's per-trade fee."""
    return price.cast(PRICE) * fee_pct.cast(FEE_PCT) * _hundredth()


def position_value(position: Column, price: Column) -> Column:
    """Exact summed position x price, as ``decimal(38,10)``."""
    return at_price(position.cast(QTY_SUM), price, 8)


def at_price(amount: Column, price: Column, scale: int) -> Column:
    """Exact ``amount`` (of up to 24 digits, ``scale`` of them decimals) x price, as ``decimal(38, scale + 2)``.

    A price of 1e11 or more would leave no room for the decimals of the
    product, so its millions and the rest of it are multiplied apart.
    """
    result, million = f"decimal(38,{scale + 2})", F.lit(Decimal(1_000_000))
    price = price.cast(PRICE)
    millions = F.call_function("div", price, million).cast("decimal(10,0)")
    rest = (price - millions * million).cast("decimal(8,2)")
    large = ((amount * millions).cast(f"decimal(30,{scale})") * million).cast(result) + (amount * rest).cast(result)
    bounded = (amount * price.try_cast(PRICE_BOUNDED)).cast(result)
    return F.when(F.abs(price) < F.lit(Decimal(10) ** 11), bounded).otherwise(large)


def repeat(x: Column, times: Column, scale: int = 8) -> Column:
    """Exact ``x * times`` for a repeat count below 1e5, as ``decimal(38, scale)``.

    Used where a join to several identical price rows counts a trade once per
    row; ``x`` must stay below ``10 ** (32 - scale)``.
    """
    return x.cast(f"decimal(32,{scale})") * times.cast(COUNT_FACTOR)


def _ratio2_sql(n: str, d: str, factor: int, operand: str) -> str:
    """SQL text of ``ratio2`` for SQL expressions ``n`` and ``d`` (parsed once)."""
    n = f"CAST(({n}) AS {operand})"
    d = f"CAST(({d}) AS {operand})"
    times = 200 * factor
    scaled = f"(abs({n}) * CAST({times} AS DECIMAL({len(str(times))},0)) + abs({d}))"
    hundredths = f"({scaled} div (abs({d}) * CAST(2 AS DECIMAL(1,0))))"
    sign = f"(CASE WHEN ({n} < 0) != ({d} < 0) THEN CAST(-1 AS DECIMAL(1,0)) ELSE CAST(1 AS DECIMAL(1,0)) END)"
    exact = f"CAST({sign} * CAST({hundredths} AS DECIMAL(20,0)) * 0.01BD AS DOUBLE)"
    fits = f"(CAST(abs({n}) AS DOUBLE) * {factor} < CAST(abs({d}) AS DOUBLE) * 9.0E16)"
    approx = (f"CAST(round(try_divide({n} * CAST({factor} AS DECIMAL({len(str(factor))},0)), {d}), 2)"
              " AS DOUBLE)")
    return (f"CASE WHEN abs({d}) = 0 THEN CAST(NULL AS DOUBLE) "
            f"WHEN {fits} THEN {exact} ELSE {approx} END")


def ratio2(numerator: Column | str, denominator: Column | str, factor: int = 1,
           operand: str = RATIO_OPERAND) -> Column:
    """Round ``factor * numerator / denominator`` half away from zero to 2 places.

    The quotient is exact: with n and d as ``operand`` (which must hold all their
    decimals) the result
    is ``sign * ((200*factor*|n| + |d|) div (2*|d|)) / 100``, where ``div`` is
    Spark's exact integral division.  A zero or null divisor gives null.  A
    quotient too large for a long (above about 9e16) falls back to Spark's
    6-digit decimal division, which is then far from any rounding boundary.

    Operands are Columns or SQL expression strings; with two strings the
    whole expression is parsed in one call, which keeps wide reports quick
    to build.
    """
    if isinstance(numerator, str) and isinstance(denominator, str):
        return F.expr(_ratio2_sql(numerator, denominator, factor, operand))
    n = (F.expr(numerator) if isinstance(numerator, str) else numerator).cast(operand)
    d = (F.expr(denominator) if isinstance(denominator, str) else denominator).cast(operand)
    an, ad = F.abs(n), F.abs(d)
    scaled = an * F.lit(Decimal(200 * factor)) + ad
    hundredths = F.call_function("div", scaled, ad * F.lit(Decimal(2)))
    sign = F.when((n < 0) != (d < 0), F.lit(Decimal(-1))).otherwise(F.lit(Decimal(1)))
    exact = sign * hundredths.cast("decimal(20,0)") * _hundredth()
    fits = an.cast("double") * factor < ad.cast("double") * 9.0e16
    approx = F.round(F.try_divide(n * F.lit(Decimal(factor)), d), 2)
    return (
        F.when(ad == 0, F.lit(None))
        .when(fits, exact.cast("double"))
        .otherwise(approx.cast("double"))
    )


def exact_mean2(total: Column | str, count: Column | str) -> Column:
    """Rounded mean from an exact sum and a count; null when the count is 0."""
    return ratio2(total, count)
