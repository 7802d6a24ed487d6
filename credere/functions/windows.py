"""Ordered row-frame windows that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(...).rowsBetween(-halo, 0)`` runs every
row of a key in one task. That suits ordinary card accounts, but a single
hot key (a commercial card, or the null key) may hold a third of a table.

``skewed_ordered_window`` therefore splits the input:

* keys with at most ``max_rows_per_key`` rows use the plain window (one
  shuffle on the key);
* rows of hotter keys get their exact 0-based position within the key,
  computed from per-bucket counts (buckets are small ranges of the order
  columns), are cut into chunks of ``chunk_rows`` positions, and each chunk
  also receives the last ``halo`` rows of the chunk before it. The window then
  runs per (key, chunk) ordered by position, and the borrowed rows are
  dropped again.

Both paths evaluate the same frame, so the result does not depend on where a
key falls.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.joins import broadcast_if_small

DEFAULT_MAX_ROWS_PER_KEY = 1_000_000
DEFAULT_CHUNK_ROWS = 250_000
#: Rows that a task sorts or groups at a time, on average.
ROWS_PER_TASK = 500_000

# compute(df, partition_cols, order_cols) -> df with the window columns added;
# it builds Window.partitionBy(*partition_cols).orderBy(*order_cols) itself.
WindowCompute = Callable[[DataFrame, list[Column], list[Column]], DataFrame]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` partitioned on ``keys``, with more tasks than usual if ``rows`` rows need them, so that a task's memory has a bound."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > usual else df.repartition(*keys)


def skewed_ordered_window(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    buckets: Sequence[Column],
    halo: int,
    compute: WindowCompute,
    max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a row-frame window reaching ``halo`` rows back, splitting hot keys.

    ``order`` must be a total order within a key. ``buckets`` are coarse,
    order-preserving groupings of it (for example the date and
    ``id div 65536``); no bucket of a key should hold more rows than a task can
    sort. ``prepare`` runs on each path after the rows are partitioned on the
    key, so a per-key cleanup such as removing repeated rows does not need a
    shuffle of its own.
    """
    if chunk_rows <= halo:
        raise ValueError("chunk_rows must exceed halo")
    prepare = prepare or (lambda d: d)

    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    hot_keys = counts.where(F.col("__rows") > max_rows_per_key).select(key)
    # At most rows / max_rows_per_key keys can be hot, so this list is bounded.
    rows, most = (x or 0 for x in counts.agg(F.sum("__rows"), F.max("__rows")).first())
    if most <= max_rows_per_key:
        return compute(prepare(spread(df, rows, key)), [F.col(key)], list(order))
    hot = broadcast_if_small(hot_keys)

    cold = df.join(hot, _null_safe_on(df, hot, [key]), "left_anti")
    cold = prepare(spread(cold, rows, key))
    cold_out = compute(cold, [F.col(key)], list(order))

    hot_rows = prepare(df.join(hot, _null_safe_on(df, hot, [key]), "left_semi"))
    bucket_names = [f"__b{i}" for i in range(len(buckets))]
    hot_rows = hot_rows.withColumns(dict(zip(bucket_names, buckets)))
    per_bucket = hot_rows.groupBy(key, *bucket_names).agg(F.count(F.lit(1)).alias("__n"))
    by_key = Window.partitionBy(key).orderBy(*bucket_names)
    offsets = per_bucket.withColumn("__offset", F.sum("__n").over(by_key) - F.col("__n")).drop("__n")
    r, o = hot_rows.alias("r"), offsets.alias("o")
    placed = r.join(o, _null_safe_on(r, o, [key, *bucket_names]), "inner").select("r.*", "o.__offset")
    in_bucket = Window.partitionBy(key, *bucket_names).orderBy(*order)
    placed = placed.withColumn("__pos", F.col("__offset") + F.row_number().over(in_bucket) - 1)
    chunk = F.floor(F.col("__pos") / F.lit(chunk_rows)).cast("long")
    borrowed = (F.col("__pos") % F.lit(chunk_rows)) >= F.lit(chunk_rows - halo)
    placed = placed.withColumn("__chunk", chunk).withColumn(
        "__chunk_x", F.explode(F.when(borrowed, F.array(chunk, chunk + 1)).otherwise(F.array(chunk)))
    )
    hot_out = compute(placed, [F.col(key), F.col("__chunk_x")], [F.col("__pos")])
    hot_out = hot_out.where(F.col("__chunk_x") == F.col("__chunk")).drop(
        *bucket_names, "__offset", "__pos", "__chunk", "__chunk_x"
    )
    return cold_out.unionByName(hot_out)
