"""Exact decimal rounding on integer counts.

Percentages are computed with integer division so that every engine returns the same
digits: 100 * n / d rounded to `digits` decimals with halves up is
floor((2 * 10^(digits+2) * n + d) / (2 * d)) / 10^digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from telcolens.functions.text import col


def round_half_up_sql(n: str, d: str, digits: int = 1) -> str:
    """SQL of 100 * n / d rounded half up to `digits` decimals; NULL when d is 0 or NULL."""
    scale = 10 ** digits
    return (f"CASE WHEN {d} != 0 THEN CAST(floor(try_divide(CAST({n} AS BIGINT) * {2 * 100 * scale} + {d}, "
            f"CAST({d} AS BIGINT) * 2)) AS DOUBLE) / {float(scale)} END")


def round_half_up(n, d, digits: int = 1) -> Column:
    """100 * n / d rounded half up to `digits` decimals; NULL when d is 0 or NULL."""
    if isinstance(n, str) and isinstance(d, str):
        return F.expr(round_half_up_sql(f"`{n}`", f"`{d}`", digits))
    n, d = col(n).cast("long"), col(d).cast("long")
    scale = 10 ** digits
    num = n * F.lit(2 * 100 * scale) + d
    q = F.floor(F.try_divide(num, d * 2)).cast("long")
    # floor of the double quotient is exact while denominator x quotient stays below 2^52.
    return F.when(d != 0, q.cast("double") / F.lit(float(scale)))


def pct1(n, d) -> Column:
    """One-decimal percentage, halves up, NULL on a zero denominator."""
    return round_half_up(n, d, 1)


def safe_div_one(d) -> Column:
    """A denominator with 0 replaced by 1."""
    d = col(d)
    return F.when(d == 0, F.lit(1)).otherwise(d)
