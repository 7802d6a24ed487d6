"""Jobs that seed policy and generate stand-in portfolios into a table store.

A table that the store lacks starts from the files under ``root``, which are
neither copied nor changed. New rows are appended as files of their own, and
later steps read them from there, so their ids cannot shift and a stopped run
leaves the table as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import generate as G
from credere.operators import underwriting as U
from credere.sources.policy import standard_bands, standard_rules
from credere.sources.schema import SCHEMAS, TABLES
from credere.sources.store import TableStore
from credere.sources.tables import conform, new_store, read_table, table_path

# Defaults of the generating jobs when run without parameters.
DEFAULT_AS_OF = dt.date(2025, 6, 30)
DEFAULT_SEED = 42
DEFAULT_N = 500
DEFAULT_CUT = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def stored_or_source(spark: SparkSession, root: str, store: TableStore, name: str) -> DataFrame:
    """The store's table ``name``, which starts as the one under ``root`` when the store has none."""
    if not store.exists(name):
        store.adopt(name, table_path(root, name))
    return store.read(name, SCHEMAS[name])


def append(store: TableStore, name: str, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows``; columns that they lack take their default, or null. Returns the stored new rows."""
    path = store.append(name, conform(new_rows, name))
    return store.spark.read.schema(SCHEMAS[name]).parquet(path)


def append_rows_into(spark: SparkSession, root: str, store: TableStore, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    """Append the transactions ingested from ``cut`` on, as a partner delivers them: without label and arrival time.

    Returns the whole table. The rows before ``cut`` are stored first, unchanged.
    """
    feed = read_table(spark, root, "card_transactions")
    store.replace("card_transactions", feed.where(F.col("ingested_at") < F.lit(cut)))
    late = feed.where(F.coalesce(F.col("ingested_at") >= F.lit(cut), F.lit(True)))
    append(store, "card_transactions", late.drop("fraud_flag", "ingested_at"))
    return store.read("card_transactions", SCHEMAS["card_transactions"])


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    return append_rows_into(spark, root, TableStore(spark, new_store(spark, "append_rows")))


def seed_fico_bands_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    existing = stored_or_source(spark, root, store, "fico_bands")
    return append(store, "fico_bands", standard_bands(spark, existing))


def seed_fico_bands(spark: SparkSession, root: str) -> DataFrame:
    return seed_fico_bands_into(spark, root, TableStore(spark, new_store(spark, "seed_bands")))


def seed_decision_rules_into(spark: SparkSession, root: str, store: TableStore, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    existing = stored_or_source(spark, root, store, "decision_rules")
    return append(store, "decision_rules", standard_rules(spark, as_of, existing))


def seed_decision_rules(spark: SparkSession, root: str) -> DataFrame:
    return seed_decision_rules_into(spark, root, TableStore(spark, new_store(spark, "seed_rules")))


def generate_applicants_into(
    spark: SparkSession, root: str, store: TableStore, n: int = DEFAULT_N, seed: int = DEFAULT_SEED
) -> DataFrame:
    existing = stored_or_source(spark, root, store, "applicants")
    return append(store, "applicants", G.generate_applicants(spark, n, seed, existing))


def generate_applicants(spark: SparkSession, root: str) -> DataFrame:
    return generate_applicants_into(spark, root, TableStore(spark, new_store(spark, "applicants")))


def generate_applications(spark: SparkSession, root: str) -> DataFrame:
    return G.generate_applications(read_table(spark, root, "applicants"), DEFAULT_AS_OF, DEFAULT_SEED)


def originate_accounts(spark: SparkSession, root: str) -> DataFrame:
    return G.originate_accounts(read_table(spark, root, "applications"), DEFAULT_SEED)


def generate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return G.generate_snapshots(read_table(spark, root, "accounts"), DEFAULT_AS_OF, DEFAULT_SEED)


def generate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return G.generate_transactions(read_table(spark, root, "accounts"), DEFAULT_AS_OF, DEFAULT_SEED)


def inject_fraud(spark: SparkSession, root: str) -> DataFrame:
    return G.inject_fraud(read_table(spark, root, "card_transactions"), seed=DEFAULT_SEED)


def build_portfolio_into(
    spark: SparkSession,
    root: str,
    store: TableStore,
    n: int = DEFAULT_N,
    seed: int = DEFAULT_SEED,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Seed policy and generate, decide and expand a stand-in portfolio, appended to the store.

    Each step reads what the previous one stored, so later steps never
    recompute earlier draws. Returns the number of rows made per table.
    """
    made: dict[str, DataFrame] = {}
    bands = stored_or_source(spark, root, store, "fico_bands")
    made["fico_bands"] = append(store, "fico_bands", standard_bands(spark, bands))
    rules = stored_or_source(spark, root, store, "decision_rules")
    made["decision_rules"] = append(store, "decision_rules", standard_rules(spark, as_of, rules))
    people = stored_or_source(spark, root, store, "applicants")
    made["applicants"] = append(store, "applicants", G.generate_applicants(spark, n, seed, people))

    apps = stored_or_source(spark, root, store, "applications")
    fresh_apps = G.generate_applications(made["applicants"], as_of, seed, existing=apps)
    decided = U.apply_decisions(fresh_apps, made["decision_rules"])
    made["applications"] = append(store, "applications", decided)

    accounts = stored_or_source(spark, root, store, "accounts")
    made["accounts"] = append(store, "accounts", G.originate_accounts(made["applications"], seed, accounts))

    snaps = stored_or_source(spark, root, store, "account_snapshots")
    made["account_snapshots"] = append(
        store, "account_snapshots", G.generate_snapshots(made["accounts"], as_of, seed, existing=snaps)
    )
    tx = stored_or_source(spark, root, store, "card_transactions")
    generated = G.generate_transactions(made["accounts"], as_of, seed, existing=tx)
    made["card_transactions"] = append(store, "card_transactions", G.inject_fraud(generated, seed=seed))

    frames = [
        made[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return build_portfolio_into(spark, root, TableStore(spark, new_store(spark, "portfolio")))
