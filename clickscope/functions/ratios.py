"""Rates rounded half up, computed exactly in integers.

Dividing two doubles and rounding the result can tip a tie the wrong way
(57/800 is 0.07125 exactly, but its binary value rounds down).  These helpers
round the exact rational ``factor * num / den`` half up to ``scale`` decimals
with integer arithmetic, ``floor((2 * 10^scale * factor * num + den) / (2 * den))``,
and only then convert to double.  A zero or NULL divisor gives NULL.
Numerators and divisors must be non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(num: Column, den: Column) -> Column:
    """Exact integral quotient (SQL ``div``); decimal ``/`` would round first."""
    return F.call_function("div", num, den)


def rate_half_up(num: str | Column, den: str | Column, scale: int = 4, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` half up, for integer counts."""
    n = _col(num).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    unit = 10**scale
    q = _div(F.lit(2 * unit * factor).cast(_WIDE) * n + d, F.lit(2).cast(_WIDE) * d)
    return q.cast("double") / F.lit(float(unit))


def money_rate_half_up(amount: str | Column, den: str | Column, scale: int = 4) -> Column:
    """``round(amount / den, scale)`` half up for a two-decimal money amount."""
    cents = (_col(amount) * 100).cast(_WIDE)
    d = F.nullif(_col(den).cast(_WIDE), F.lit(0).cast(_WIDE))
    unit = 10**scale
    q = _div(F.lit(2 * unit).cast(_WIDE) * cents + F.lit(100).cast(_WIDE) * d, F.lit(200).cast(_WIDE) * d)
    return q.cast("double") / F.lit(float(unit))
