"""Jobs that keep a stored portfolio: refreshing it from a delivery, linking its accounts, and removing what is no longer kept.

A delivery is screened table by table, parents first, against what is already
stored. So a row falls when the row that it refers to has fallen, and the
stored tables are consistent among themselves.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.operators import delinquency as D
from credere.operators import outcomes as O
from credere.operators import quality as Q
from credere.operators import underwriting as U
from credere.plans.loads import accepted_rows, reports_of, store_reports
from credere.sources.schema import SCHEMAS, TABLES
from credere.sources.store import TableStore
from credere.sources.tables import new_store, read_raw, read_table, table_path

#: Versions that stay readable when older ones are removed.
DEFAULT_KEEP = 3
#: Months after which the data of applicants who never became customers is deleted.
DEFAULT_RETENTION_MONTHS = 25


def refresh_portfolio_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Screen, decide and store the delivery under ``root``, with its reports, and account for every row.

    Rejected rows are kept with their reasons (``loads.quarantined_rows``). Of
    several accepted snapshots for an account and date only the latest load is
    stored, and applications without a decision get one where policy has one.
    Returns, for each table, how many rows were read, rejected, superseded,
    decided and stored.
    """
    raw = {name: read_raw(spark, root, name) for name in TABLES}
    for name in ("fico_bands", "decision_rules"):
        store.adopt(name, table_path(root, name))
    rules = store.read("decision_rules", SCHEMAS["decision_rules"])
    stored: dict[str, DataFrame] = {}
    counts = []
    for name in Q.QUARANTINED_TABLES:
        screened = Q.screen_table(name, {**raw, **stored}).withColumn(
            "outcome", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined")))
        store.replace(f"screened_{name}", screened, partition_by=["outcome"])
        accepted = clean = accepted_rows(store, name)
        if name == "applications":
            clean = U.underwrite_pending(accepted, rules)
        elif name == "account_snapshots":
            clean = D.resolve_snapshot_restatements(accepted).drop("restated_rows")
        store.replace(name, clean)
        stored[name] = store.read(name, SCHEMAS[name])

        read, kept, left = store.read(f"screened_{name}").count(), accepted.count(), stored[name].count()
        undecided = (lambda df: df.where(F.col("decision_status").isNull()).count()) if name == "applications" else (lambda df: 0)
        counts.append((name, read, read - kept, kept - left, undecided(accepted) - undecided(stored[name]), left))

    policy = {name: store.read(name, SCHEMAS[name]) for name in ("fico_bands", "decision_rules")}
    store_reports(store, reports_of({**policy, **stored}))
    columns = ["read_rows", "rejected_rows", "superseded_rows", "decided_rows", "stored_rows"]
    return spark.createDataFrame(counts, "table_name string, " + ", ".join(f"{c} bigint" for c in columns))


def refresh_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return refresh_portfolio_into(spark, root, TableStore(spark, new_store(spark, "refresh")))


def expire_table_versions_into(spark: SparkSession, root: str, store: TableStore, keep: int = DEFAULT_KEEP) -> DataFrame:
    """Store each month's snapshots as a version of its own, then remove all but the newest ``keep``.

    Returns every version with its date and row count, and whether it can still be read.
    """
    snapshots = read_table(spark, root, "account_snapshots")
    # One row for each month.
    rows = {r[0]: r[1] for r in snapshots.groupBy("snapshot_date").count().collect()}
    history = store.replace_by("account_snapshots", snapshots, "snapshot_date")
    gone = set(store.expire("account_snapshots", keep))
    listed = [(i, date, rows[date], version not in gone) for i, (date, version) in enumerate(history, 1)]
    return spark.createDataFrame(listed, "version int, snapshot_date date, row_count bigint, kept boolean")


def expire_table_versions(spark: SparkSession, root: str) -> DataFrame:
    return expire_table_versions_into(spark, root, TableStore(spark, new_store(spark, "expire")))


def link_accounts_to_applications_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Store, as ``account_applications``, the application that each account was opened from."""
    links = O.link_accounts_to_applications(read_table(spark, root, "accounts"), read_table(spark, root, "applications"))
    store.replace("account_applications", links)
    return store.read("account_applications")


def link_accounts_to_applications(spark: SparkSession, root: str) -> DataFrame:
    return link_accounts_to_applications_into(spark, root, TableStore(spark, new_store(spark, "links")))


def purge_expired_applicants_into(
    spark: SparkSession, root: str, store: TableStore, retention_months: int = DEFAULT_RETENTION_MONTHS,
) -> DataFrame:
    """Delete applicants who never became customers, with their applications, once all of these are old enough.

    Tables that the store lacks are first copied from ``root``, whose files stay
    as they are. The list of deleted applicants is stored as ``purged_applicants``.
    Earlier versions of both tables go too. Those that another run wrote can't be
    deleted from here, so a warning names their folders.
    """
    if retention_months < 1:
        raise ValueError("applicants are kept for at least one month")
    for name in ("applicants", "applications"):
        if not store.exists(name):
            store.replace(name, read_table(spark, root, name))
    people, applications = (store.read(name, SCHEMAS[name]) for name in ("applicants", "applications"))
    expired = U.expired_applicants(applications, read_table(spark, root, "accounts"), retention_months)
    store.replace("purged_applicants", expired)
    purged = store.read("purged_applicants")

    left = []
    for name, table in (("applicants", people), ("applications", applications)):
        store.replace(name, table.join(purged.select("applicant_id"), "applicant_id", "left_anti").select(*table.columns))
        store.expire(name, 1)
        left += store.unneeded(name, 1)
    if left:
        warnings.warn(f"deleted applicants may remain in folders written by earlier runs: {', '.join(left)}", stacklevel=2)
    return purged


def purge_expired_applicants(spark: SparkSession, root: str) -> DataFrame:
    return purge_expired_applicants_into(spark, root, TableStore(spark, new_store(spark, "purge")))
