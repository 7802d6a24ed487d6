"""Integrity checks of the portfolio model and the quarantine split.

Parquet tables enforce no keys, nulls or lengths, so these checks state the
model's constraints as jobs. Each check returns
``table_name, column_name, check_name, violations``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import broadcast_if_small
from credere.functions.windows import DEFAULT_MAX_ROWS_PER_KEY, spread
from credere.sources.schema import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    SCHEMAS,
    decimal_columns,
    string_columns,
    string_limit,
)

CHECK_COLUMNS = ["table_name", "column_name", "check_name", "violations"]
# Salt groups per key when marking repeated keys, so one very common key is spread over tasks.
KEY_SALTS = 64


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _check_row(df: DataFrame, table: str, column: str, check: str, violations: Column) -> DataFrame:
    return df.agg(violations.cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        "violations",
    )


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Null keys plus surplus rows (r - 1 for a key held by r rows) per table."""
    frames = []
    for name, key in PRIMARY_KEYS.items():
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("__r"))
        surplus = F.sum(F.when(F.col(key).isNull(), F.col("__r")).otherwise(F.col("__r") - 1))
        frames.append(_check_row(per_key, name, key, "primary_key", F.coalesce(surplus, F.lit(0))))
    return _union(frames)


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return broadcast_if_small(parent.where(F.col(key).isNotNull()).select(F.col(key).alias("__pk")).distinct())


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null foreign key names no parent, over the model's four links."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        keys = tables[child].select(col).where(F.col(col).isNotNull())
        parents = _parent_keys(tables[parent], pcol)
        orphans = keys.join(parents, keys[col] == parents["__pk"], "left_anti")
        frames.append(_check_row(orphans, child, col, "foreign_key", F.count(F.lit(1))))
    return _union(frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each of the thirteen required non-key columns."""
    frames = []
    for name, cols in REQUIRED_COLUMNS.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.unpivot([], list(cols), "column_name", "violations")
        frames.append(stacked.select(
            F.lit(name).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
            F.col("violations").cast("long").alias("violations"),
        ))
    return _union(frames)


def _too_long(col: str) -> Column:
    return F.char_length(F.col(col)) > F.lit(string_limit(col))


def _overflows(col: str, dtype: T.DecimalType) -> Column:
    bound = 10 ** (dtype.precision - dtype.scale)
    return F.abs(F.col(col).cast("double")) >= F.lit(float(bound))


def check_domains(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long strings and numbers too large for their declared decimal type, on raw values."""
    frames = []
    for name in SCHEMAS:
        df = raw_tables[name]
        checks = [(c, "max_length", _too_long(c)) for c in string_columns(name)]
        checks += [(c, "precision", _overflows(c, t)) for c, t in decimal_columns(name)]
        counts = df.agg(*[F.count_if(cond).alias(f"{c}") for c, _, cond in checks])
        stacked = counts.unpivot([], [c for c, _, _ in checks], "column_name", "violations")
        kinds = F.create_map(*[x for c, k, _ in checks for x in (F.lit(c), F.lit(k))])
        frames.append(stacked.select(
            F.lit(name).alias("table_name"), "column_name", kinds[F.col("column_name")].alias("check_name"),
            F.col("violations").cast("long").alias("violations"),
        ))
    return _union(frames)


# ---------------------------------------------------------------- quarantine

QUARANTINED_TABLES = ("applicants", "applications", "accounts", "account_snapshots", "card_transactions")


def mark_repeated_keys(df: DataFrame, key: str, max_rows_per_key: int = DEFAULT_MAX_ROWS_PER_KEY) -> DataFrame:
    """Add ``__repeated``: true on all but one row of each non-null key held by several rows.

    Rows fall into ``KEY_SALTS`` groups per key by a hash of the whole
    row (exact copies stay together); the kept row is the first, in column
    order, of the key's lowest salt group. Only if some key has very many rows
    are its groups spread over tasks, which moves the table twice.
    """
    cols = df.columns
    salt = F.pmod(F.hash(*[F.col(c) for c in cols]), F.lit(KEY_SALTS))
    salted = df.withColumn("__salt", salt)
    rows, most = (x or 0 for x in df.groupBy(key).agg(F.count("*").alias("n")).agg(F.sum("n"), F.max("n")).first())
    if most <= max_rows_per_key:
        in_order = Window.partitionBy(key).orderBy("__salt", *[F.col(c).asc_nulls_first() for c in cols])
        repeated = F.col(key).isNotNull() & (F.row_number().over(in_order) > 1)
        return spread(salted, rows, key).withColumn("__repeated", repeated).drop("__salt")
    first_salt = salted.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("__salt").alias("__first_salt"))
    w = Window.partitionBy(key, "__salt").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    ranked = salted.withColumn("__rn", F.row_number().over(w))
    marked = ranked.join(first_salt, key, "left")
    repeated = F.col(key).isNotNull() & ~((F.col("__salt") == F.col("__first_salt")) & (F.col("__rn") == 1))
    return marked.withColumn("__repeated", repeated).drop("__salt", "__first_salt", "__rn")


def screen_table(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``name`` with ``reasons``: the integrity rules each row breaks (empty when none)."""
    df = tables[name]
    key = PRIMARY_KEYS[name]
    df = mark_repeated_keys(df, key)
    reasons: list[Column] = [
        F.when(F.col(key).isNull(), F.lit("null_key")),
        F.when(F.col("__repeated"), F.lit("duplicate_key")),
    ]
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child != name:
            continue
        parents = _parent_keys(tables[parent], pcol).withColumn("__has_parent", F.lit(True))
        df = df.join(parents, df[col] == parents["__pk"], "left").drop("__pk")
        reasons.append(F.when(F.col(col).isNotNull() & F.col("__has_parent").isNull(), F.lit("orphan")))
    required = REQUIRED_COLUMNS.get(name, ())
    if required:
        reasons.append(F.when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]), F.lit("required_null")))
    long_cols = string_columns(name)
    if long_cols:
        reasons.append(F.when(reduce(lambda a, b: a | b, [F.coalesce(_too_long(c), F.lit(False)) for c in long_cols]),
                              F.lit("too_long")))
    dec_cols = decimal_columns(name)
    if dec_cols:
        reasons.append(F.when(reduce(lambda a, b: a | b, [F.coalesce(_overflows(c, t), F.lit(False)) for c, t in dec_cols]),
                              F.lit("overflow")))
    tagged = df.withColumn("reasons", F.filter(F.array(*reasons), lambda r: r.isNotNull()))
    return tagged.drop(*[c for c in tagged.columns if c.startswith("__")])


def quarantine_summary(screened: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, reason), plus an ``accepted`` row per table for rows without a reason."""
    frames = []
    for name, df in screened.items():
        reason = F.explode_outer(F.when(F.size("reasons") > 0, F.col("reasons")).otherwise(F.array(F.lit("accepted"))))
        frames.append(
            df.select(reason.alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
            .select(F.lit(name).alias("table_name"), "reason", "rejected_rows")
        )
    return _union(frames)
