"""Keyed pseudo-random draws that do not depend on partitioning.

``rand(seed)`` gives different values when the partitioning changes, so the
generators derive every draw from a hash of (tag, row key) instead. ``tag``
names the draw and carries the seed, so independent columns use different
tags. The same arithmetic is easy to state in SQL, which lets tests recompute
generated values in another engine.

* ``unit_hash(tag, key)``: the first 8 hex digits of ``md5(tag || ':' || key)``
  as an integer in [0, 2^32).
* ``pick(tag, key, n)``: uniform integer in [0, n), like ``floor(random() * n)``.
* ``rounded(tag, key, n)``: integer in [0, n] with half weight on both ends,
  like ``round(random() * n)``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def seeded_tag(name: str, seed: int) -> str:
    return f"{name}{seed}"


def unit_hash(tag: str, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(tag + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast(T.LongType())


def pick(tag: str, key: Column, n: int) -> Column:
    if not 0 < n < 2 ** 31:
        raise ValueError("n must be in [1, 2^31)")
    return F.shiftright(unit_hash(tag, key) * F.lit(n), 32)


def rounded(tag: str, key: Column, n: int) -> Column:
    if not 0 < n < 2 ** 31:
        raise ValueError("n must be in [1, 2^31)")
    return F.shiftright(unit_hash(tag, key) * F.lit(n) + F.lit(2 ** 31), 32)


def uniform_decimal(tag: str, key: Column, low: str, high: str, scale: int, dtype: T.DecimalType) -> Column:
    """Uniform value on [low, high] at ``scale`` decimals, as ``dtype``."""
    lo, hi = Decimal(low), Decimal(high)
    steps = int((hi - lo).scaleb(scale))
    unit = Decimal(1).scaleb(-scale)
    return (F.lit(lo) + rounded(tag, key, steps) * F.lit(unit)).cast(dtype)


def choice(tag: str, key: Column, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (pick(tag, key, len(values)) + 1).cast("int"))
