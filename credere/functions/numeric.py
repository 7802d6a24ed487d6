"""Exact decimal arithmetic for report ratios.

Spark rounds a decimal division or mean to a working scale before any
``round`` is applied, so ``round(avg(x), 4)`` can round twice. The helpers here
scale both sides to whole numbers and round the quotient half up (away from
zero) in integer decimal arithmetic, which is exact at any size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHOLE = T.DecimalType(38, 0)


def _as_whole(col: Column, scale: int) -> Column:
    """``col * 10**scale`` as ``decimal(38,0)``; exact when ``col`` has at most ``scale`` decimals."""
    if scale:
        col = col * F.lit(10 ** scale)
    return col.cast(_WHOLE)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_WHOLE)


def ratio_half_up(
    num: Column,
    den: Column,
    scale: int,
    precision: int,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``round_half_up(factor * num / den, scale)`` as ``decimal(precision, scale)``.

    ``num`` and ``den`` hold exact values with at most ``num_scale`` and
    ``den_scale`` decimals. The result is null when ``den`` is null or zero, or
    when ``num`` is null.
    """
    a = _as_whole(num, num_scale)
    b = _as_whole(den, den_scale)
    shift = scale + den_scale - num_scale
    if factor != 1:
        a = a * F.lit(factor)
    if shift > 0:
        a = a * F.lit(10 ** shift)
    elif shift < 0:
        b = b * F.lit(10 ** (-shift))
    a = a.cast(_WHOLE)
    b = b.cast(_WHOLE)
    abs_a, abs_b = F.abs(a), F.abs(b)
    magnitude = _floor_div(abs_a * 2 + abs_b, abs_b * 2)
    negative = (a < 0) != (b < 0)
    q = F.when(negative, -magnitude).otherwise(magnitude)
    value = q if scale == 0 else q * F.lit(Decimal(1).scaleb(-scale))
    return F.when(b != 0, value.cast(T.DecimalType(precision, scale)))


def pct_half_up(part: Column, whole: Column, scale: int = 2, precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up, for counts; null when ``whole`` is 0."""
    return ratio_half_up(part, whole, scale, precision, factor=100)


def mean_half_up(col: Column, col_scale: int, scale: int, precision: int) -> Column:
    """Aggregate: mean of the non-null values of ``col`` rounded half up to ``scale`` decimals."""
    return ratio_half_up(F.sum(col), F.count(col), scale, precision, num_scale=col_scale)


def dec(value: str, precision: int, scale: int) -> Column:
    """A decimal literal of an exact declared type (Python floats would turn products into doubles)."""
    return F.lit(Decimal(value)).cast(T.DecimalType(precision, scale))


def round_half_up(col: Column, scale: int, precision: int) -> Column:
    """Round an exact decimal half up (Spark's decimal ``round``) and fix the declared type."""
    return F.round(col, scale).cast(T.DecimalType(precision, scale))
