"""Exact arithmetic helpers.

Ratios and shares are rounded half away from zero from their exact value.
Spark's decimal division keeps only six fractional digits once precision runs
out, so ratios go through integer arithmetic instead: for integers ``n`` and
``d > 0``, ``round(n / d, s) = (2·n·10^s + d) div (2·d) / 10^s``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integral(c: Column, input_scale: int) -> Column:
    scaled = c * F.lit(10**input_scale) if input_scale else c
    return scaled.cast("decimal(38,0)")


def exact_rational_key(
    num: str | Column, den: str | Column, scale: int, input_scale: int = 0
) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` digits, as a long.

    The result is the rounded ratio times ``10^scale``. ``num`` and ``den`` must
    be exact numbers with at most ``input_scale`` fractional digits. NULL when
    either is NULL or ``den`` is 0.
    """
    n = _integral(_col(num), input_scale)
    d = _integral(_col(den), input_scale)
    an, ad = F.abs(n), F.abs(d)
    two = F.lit(2).cast("decimal(1,0)")
    pow10 = F.lit(10**scale).cast(f"decimal({scale + 1},0)")
    top = (two * an * pow10 + ad).cast("decimal(38,0)")
    bottom = (two * ad).cast("decimal(38,0)")
    # Decimal remainder is exact, and (top - remainder) divides evenly, so the
    # quotient below is an exact integer despite decimal division rounding.
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("long"))


def round_ratio(
    num: str | Column,
    den: str | Column,
    scale: int,
    precision: int = 38,
    input_scale: int = 0,
) -> Column:
    """Exact half-up ``num / den`` as ``decimal(precision, scale)``; NULL for a 0 or NULL denominator."""
    key = exact_rational_key(num, den, scale, input_scale)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1)
    return (key.cast("decimal(20,0)") * unit).cast(f"decimal({precision},{scale})")


def percent_of_total(
    part: str | Column, total: str | Column, digits: int = 2, input_scale: int = 2
) -> Column:
    """Share of ``part`` in ``total`` on a 0-100 scale, rounded half-up."""
    return round_ratio(_col(part) * 100, total, digits, 7, input_scale)
