"""Small helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.sources.tables import checkpoint_dir

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not have, so that its own columns stay."""
    taken = {c.lower() for c in df.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later reads neither recompute it
    nor depend on the executors that made it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def crc_bucket(column: str, buckets: int) -> Column:
    """crc32 of an id written as text, modulo ``buckets``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % buckets
