"""Typed readers and table stores for the portfolio.

Every table lives as one Parquet dataset named after the table under a root
folder: ``<root>/<name>.parquet``. Readers apply the declared schema so that
Catalyst prunes columns and pushes filters into the scan.

Stored results go to a *store*: a folder of Parquet tables. Jobs that run
without an explicit store take a fresh one under the session's warehouse
folder (``spark.sql.warehouse.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.sources.schema import SCHEMAS, TABLES


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``; accepts both ``name.parquet`` and ``name`` folders."""
    candidate = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(candidate) or not os.path.exists(os.path.join(root, name)):
        return candidate
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared column types (extra file columns are not read)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` as stored, without imposing the declared types."""
    return spark.read.parquet(table_path(root, name))


def read_portfolio(spark: SparkSession, root: str, names=TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def cast_to_declared(df: DataFrame, name: str) -> DataFrame:
    """Cast declared columns to their declared types; keep any other columns as they are."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    declared = {f.name for f in schema.fields}
    extra = [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols, *extra)


#: Values that a column takes when new rows leave it out.
DEFAULTS = {("card_transactions", "fraud_flag"): False}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select exactly the declared columns of ``name``, cast, in declared order. A column that ``df``
    lacks has its default, or null."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(DEFAULTS.get((name, f.name))).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def new_store(spark: SparkSession, purpose: str) -> str:
    """A fresh store folder under the warehouse, unique to this run."""
    return os.path.join(warehouse_dir(spark), "credere", f"{purpose}-{uuid.uuid4().hex[:12]}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master an unset folder is replaced by one under the warehouse; on
    a cluster the setting is required, because lineage must be cut on shared
    storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = os.path.join(warehouse_dir(spark), "credere", "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
