"""Fragments for the DuckDB SQL that sits beside each report and states its result.

DuckDB divides decimals as doubles and narrows decimal products, so the
checking SQL computes money in fixed point: every measure becomes a HUGEINT
count of 10**-scale units, products add scales, and rounding and division are
integer operations.  These helpers build those fragments as text.
"""

from __future__ import annotations


def fx(expr: str, scale: int) -> str:
    """``expr`` (a decimal) as a HUGEINT count of ``10**-scale`` units."""
    return f"CAST(CAST({expr} AS DECIMAL(38,{scale})) * {10 ** scale} AS HUGEINT)"


def qty(expr: str = "quantity") -> str:
    return fx(expr, 8)


def price(expr: str = "price") -> str:
    return fx(expr, 2)


def pct(expr: str = "percentage_fee") -> str:
    return fx(expr, 2)


def sign(x: str) -> str:
    return f"(CASE WHEN ({x}) < 0 THEN -1 ELSE 1 END)"


def r2(x: str, scale: int) -> str:
    """Round a fixed-point value half away from zero to 2 places, as a DOUBLE."""
    if scale == 2:
        return f"(({x})::DOUBLE / 100)"
    if scale < 2:
        return f"(({x}) * {10 ** (2 - scale)})::DOUBLE / 100"
    half, unit = 5 * 10 ** (scale - 3), 10 ** (scale - 2)
    return f"({sign(x)} * ((abs({x}) + {half}) // {unit}))::DOUBLE / 100"


def ratio2(n: str, n_scale: int, d: str, d_scale: int, factor: int = 1) -> str:
    """Exact ``factor * n / d`` rounded half away from zero to 2 places; null on 0."""
    if n_scale > d_scale:
        d = f"(({d}) * {10 ** (n_scale - d_scale)})"
    elif d_scale > n_scale:
        n = f"(({n}) * {10 ** (d_scale - n_scale)})"
    body = (f"{sign(n)} * {sign(d)} * "
            f"((({200 * factor}) * abs({n}) + abs({d})) // (2 * abs({d})))")
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE ({body})::DOUBLE / 100 END)"


def signed_qty(q: str = "quantity", side: str = "txn_type") -> str:
    """Fixed-point (scale 8) signed quantity: + for exact BUY, - otherwise."""
    return f"(CASE WHEN {side} = 'BUY' THEN {qty(q)} ELSE -{qty(q)} END)"


def dbl(x: str, scale: int) -> str:
    """An unrounded fixed-point value as a DOUBLE."""
    return f"(({x})::DOUBLE / {10 ** scale})"
