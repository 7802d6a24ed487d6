"""Size-checked broadcasts and point-in-interval joins.

Policy tables (score bands, decision rules) are tiny, but they are data, so
nothing assumes their size: a side is broadcast only after counting it, and a
range join falls back to an equi join on exploded integer points when the
interval side is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000
# Largest number of integer points an interval table may expand to before it
# is clipped to the range of points actually present on the other side.
MAX_EXPANDED_POINTS = 5_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a bounded count: reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when its row count is proven small; otherwise ``df`` for a shuffle join."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def expand_intervals(
    intervals: DataFrame,
    lo: str,
    hi: str,
    point: str,
    points_from: DataFrame | None = None,
    points_col: str | None = None,
) -> DataFrame:
    """One row per integer point of each closed interval [lo, hi], named ``point``.

    When the intervals would expand to more than ``MAX_EXPANDED_POINTS`` rows
    they are first clipped to the smallest and largest value of
    ``points_from[points_col]``, which is all a join needs.
    """
    lo_c, hi_c = F.col(lo).cast("long"), F.col(hi).cast("long")
    valid = intervals.where(F.col(lo).isNotNull() & F.col(hi).isNotNull() & (lo_c <= hi_c))
    span = valid.agg(F.sum(hi_c - lo_c + 1).alias("span")).first()["span"] or 0
    if span > MAX_EXPANDED_POINTS and points_from is not None:
        bounds = points_from.agg(F.min(points_col).alias("pmin"), F.max(points_col).alias("pmax")).first()
        if bounds["pmin"] is None:
            return valid.withColumn(point, F.lit(None).cast("int")).limit(0)
        lo_c = F.greatest(lo_c, F.lit(int(bounds["pmin"])))
        hi_c = F.least(hi_c, F.lit(int(bounds["pmax"])))
        valid = valid.where(lo_c <= hi_c)
    return valid.withColumn(point, F.explode(F.sequence(lo_c.cast("int"), hi_c.cast("int"))))


def join_point_in_interval(
    facts: DataFrame,
    point: Column | str,
    intervals: DataFrame,
    lo: str,
    hi: str,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join each fact row to every interval row with ``lo <= point <= hi``.

    Small interval tables are broadcast and matched by a nested loop against
    each streamed fact row (no shuffle of the facts). Large ones are expanded
    to integer points and equi-joined, which Spark runs as a hash or
    sort-merge join.
    """
    point_c = F.col(point) if isinstance(point, str) else point
    if is_small(intervals, max_rows):
        cond = point_c.between(F.col(lo), F.col(hi))
        return facts.join(F.broadcast(intervals), cond, how)
    key = "__interval_point"
    expanded = expand_intervals(intervals, lo, hi, key, facts.select(point_c.alias(key)), key)
    return facts.join(expanded, point_c == F.col(key), how).drop(key)
