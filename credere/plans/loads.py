"""Jobs that store tables: typed loads, clustered layouts, cleanups and incremental merges.

Every job comes in two forms. ``<job>_into(spark, root, store, ...)`` reads
the portfolio under ``root`` and writes into a ``TableStore`` at ``store``;
``<job>(spark, root)`` runs it into a fresh store under the session's
warehouse folder and returns the stored result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.operators import delinquency as D
from credere.operators import fraud as FR
from credere.operators import quality as Q
from credere.operators import risk as R
from credere.operators import transactions as TX
from credere.operators import underwriting as U
from credere.sources.schema import CARD_TRANSACTIONS, SCHEMAS, TABLES
from credere.sources.store import TableStore
from credere.sources.tables import cast_to_declared, conform, new_store, read_raw, read_table

COUNTS_SCHEMA = "table_name string, row_count bigint"
# Rows, about, in a file of a clustered fact table.
ROWS_PER_FILE = 5_000_000


def _counts(spark: SparkSession, rows: list[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """One row per stored table with its row count, read back from the stored files."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(label), "row_count") for n, df in rows]
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- typed load

def load_portfolio_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Store each of the seven tables with its declared types, every row and extra column kept."""
    stored = []
    for name in TABLES:
        typed = cast_to_declared(read_raw(spark, root, name), name)
        store.replace(name, typed)
        stored.append((name, store.read(name)))
    return _counts(spark, stored)


def load_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return load_portfolio_into(spark, root, TableStore(spark, new_store(spark, "load_portfolio")))


# ---------------------------------------------------------------- clustered layouts

def write_clustered_into(spark: SparkSession, root: str, store: TableStore, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Lay the four fact tables out for their access paths.

    * applications: range-partitioned and sorted by ``fico_score``, so each
      file covers a score range and score filters skip files by min/max;
    * accounts and applications: hash-clustered alike on ``applicant_id``
      into the same number of files (``*_by_applicant``), sorted within files;
    * snapshots: partitioned by ``snapshot_date``, sorted by ``account_id``;
    * transactions: range-partitioned and sorted by (account_id,
      transaction_date); a very active account spans several files by date.
    """
    apps = read_table(spark, root, "applications")
    acc = read_table(spark, root, "accounts")
    snaps = read_table(spark, root, "account_snapshots")
    tx = read_table(spark, root, "card_transactions")

    # Parquet footers hold the row counts, so counting reads no data. The two tables that are joined on
    # the applicant get the same number of files.
    by_fico, by_applicant, by_month, by_account = (
        max(1, -(-count // rows_per_file))
        for count in (apps.count(), max(apps.count(), acc.count()), snaps.count(), tx.count())
    )
    layouts = {
        "applications": apps.repartitionByRange(by_fico, "fico_score").sortWithinPartitions("fico_score"),
        "applications_by_applicant": apps.repartition(by_applicant, "applicant_id").sortWithinPartitions("applicant_id"),
        "accounts": acc.repartition(by_applicant, "applicant_id").sortWithinPartitions("applicant_id"),
        "account_snapshots": snaps.repartitionByRange(by_month, "snapshot_date", "account_id").sortWithinPartitions(
            "snapshot_date", "account_id"
        ),
        "card_transactions": tx.repartitionByRange(by_account, "account_id", "transaction_date").sortWithinPartitions(
            "account_id", "transaction_date"
        ),
    }
    stored = []
    for name, df in layouts.items():
        store.replace(name, df, partition_by=["snapshot_date"] if name == "account_snapshots" else None)
        if name != "applications_by_applicant":
            stored.append((name, store.read(name)))
    return _counts(spark, stored)


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    return write_clustered_into(spark, root, TableStore(spark, new_store(spark, "write_clustered")))


# ---------------------------------------------------------------- cleanups

def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "dedupe_transactions"))
    store.replace("card_transactions", FR.dedupe_transactions(read_table(spark, root, "card_transactions")))
    return store.read("card_transactions")


def resolve_snapshot_restatements(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "resolve_snapshots"))
    store.replace("account_snapshots", D.resolve_snapshot_restatements(read_table(spark, root, "account_snapshots")))
    return store.read("account_snapshots")


def quarantine_invalid_rows_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Store accepted rows per table and rejected rows with their reasons; return counts per reason.

    Each table is screened once and written once, partitioned by outcome, so
    the accepted table and the quarantine are two partitions of one write.
    """
    # As stored: a value too large for its declared type is a finding here, not a failed read.
    tables = {n: read_raw(spark, root, n) for n in TABLES}
    screened = {}
    for name in Q.QUARANTINED_TABLES:
        tagged = Q.screen_table(name, tables).withColumn(
            "outcome", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined"))
        )
        store.replace(f"screened_{name}", tagged, partition_by=["outcome"])
        screened[name] = store.read(f"screened_{name}")
    return Q.quarantine_summary(screened)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_invalid_rows_into(spark, root, TableStore(spark, new_store(spark, "quarantine")))


def accepted_rows(store: TableStore, name: str) -> DataFrame:
    """The rows without a finding, in the table's declared types."""
    return conform(store.read(f"screened_{name}").where(F.col("outcome") == "accepted"), name)


def quarantined_rows(store: TableStore, name: str) -> DataFrame:
    return store.read(f"screened_{name}").where(F.col("outcome") == "quarantined").drop("outcome")


# ---------------------------------------------------------------- decisions

def underwrite_pending_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Decide pending applications under the policy in force on their date and store the table.

    The stored applications table is the one updated; it is first taken from
    ``root`` when the store has none. Rerunning decides nothing new.
    """
    if not store.exists("applications"):
        store.replace("applications", read_table(spark, root, "applications"))
    current = store.read("applications", SCHEMAS["applications"])
    rules = read_table(spark, root, "decision_rules")
    store.replace("applications", U.underwrite_pending(current, rules))
    return store.read("applications", SCHEMAS["applications"])


def underwrite_pending_applications(spark: SparkSession, root: str) -> DataFrame:
    return underwrite_pending_into(spark, root, TableStore(spark, new_store(spark, "underwrite")))


# ---------------------------------------------------------------- the six reports

#: The columns that each report is sorted by when it is stored; amounts put the largest first.
REPORT_ORDER = {
    "approval_rate_by_tier": ["risk_tier"],
    "exposure_by_tier": ["total_exposure"],
    "delinquency_roll": ["account_id", "snapshot_date", "snapshot_id"],
    "delinquency_distribution": ["delinquency_status"],
    "fraud_anomalies": ["account_id", "transaction_date", "transaction_id"],
    "expected_loss": ["expected_loss"],
}
LARGEST_FIRST = {"total_exposure", "expected_loss"}


def reports_of(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six portfolio reports over the given tables."""
    return {
        "approval_rate_by_tier": U.approval_rate_by_tier(tables["applications"], tables["fico_bands"]),
        "exposure_by_tier": R.exposure_by_tier(tables["accounts"], tables["applications"], tables["fico_bands"]),
        "delinquency_roll": D.delinquency_roll(tables["account_snapshots"]),
        "delinquency_distribution": D.delinquency_distribution(tables["account_snapshots"]),
        "fraud_anomalies": FR.fraud_anomalies(tables["card_transactions"]),
        "expected_loss": R.expected_loss(tables["accounts"], tables["applications"], tables["fico_bands"]),
    }


def store_reports(store: TableStore, reports: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """Store each report sorted, replacing its earlier table: its files, in name order, hold its rows in order."""
    stored = []
    for name, report in reports.items():
        store.replace(name, report.sort(REPORT_ORDER[name], ascending=[c not in LARGEST_FIRST for c in REPORT_ORDER[name]]))
        stored.append((name, store.read(name)))
    return stored


def run_portfolio_reports_into(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    """Store the six portfolio reports and count their rows."""
    return _counts(spark, store_reports(store, reports_of({n: read_table(spark, root, n) for n in TABLES})), label="report_name")


def run_portfolio_reports(spark: SparkSession, root: str) -> DataFrame:
    return run_portfolio_reports_into(spark, root, TableStore(spark, new_store(spark, "reports")))


# ---------------------------------------------------------------- incremental transaction loads

TX_COLUMNS = [f.name for f in CARD_TRANSACTIONS.fields]
#: Loaded ``ingested_at`` ranges: from (null: the start of the feed) up to, not including, before.
LOAD_STATE = T.StructType([T.StructField("loaded_from", T.TimestampType()), T.StructField("loaded_before", T.TimestampType())])


def _batch_name(start: dt.datetime | None, end: dt.datetime | None) -> str:
    fmt = "%Y%m%dT%H%M%S%f"
    return f"from-{start.strftime(fmt) if start else 'start'}-to-{end.strftime(fmt) if end else 'end'}"


def ingestion_batches(transactions: DataFrame, count: int) -> list[tuple[dt.datetime | None, dt.datetime | None]]:
    """Cut the feed into ``count`` half-open ``ingested_at`` ranges of equal duration."""
    bounds = transactions.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / count
    cuts = [lo + step * i for i in range(1, count)]
    edges = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def _in_batch(start, end):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ingested_at") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ingested_at") < F.lit(end))
    return cond


def latest_version_per_id(rows: DataFrame) -> DataFrame:
    """One row per non-null transaction_id: the one with the latest ``ingested_at``.

    Ties are broken by the whole row, so the result is the same whatever the
    order or cut of the input. Runs as a partial aggregation.
    """
    row = F.struct(*[F.col(c) for c in TX_COLUMNS])
    rank = F.struct(F.col("ingested_at"), *[F.col(c) for c in TX_COLUMNS if c != "ingested_at"])
    best = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max_by(row, rank).alias("__row")
    )
    return best.select(*[F.col("__row")[c].alias(c) for c in TX_COLUMNS])


def loaded_ranges(store: TableStore) -> list[tuple[dt.datetime | None, dt.datetime]]:
    """The loaded ranges in order; ranges that touch are one, so there are few."""
    if not store.exists("load_state"):
        return []
    return _joined_ranges([(r["loaded_from"], r["loaded_before"]) for r in store.read("load_state", LOAD_STATE).collect()])


def _joined_ranges(ranges: list[tuple[dt.datetime | None, dt.datetime]]) -> list[tuple[dt.datetime | None, dt.datetime]]:
    joined: list[tuple[dt.datetime | None, dt.datetime]] = []
    for start, before in sorted(ranges, key=lambda r: (r[0] is not None, r[0] or r[1])):
        if joined and (start is None or start <= joined[-1][1]):
            joined[-1] = (joined[-1][0], max(joined[-1][1], before))
        else:
            joined.append((start, before))
    return joined


def load_transaction_batch(store: TableStore, feed: DataFrame, start, end) -> None:
    """Merge one ``ingested_at`` batch into the stored table and record its range as loaded.

    The batch's per-id winners are stored as the segment named by the batch
    range, so loading a batch again rewrites the same segment; reads merge
    all segments by id (latest ``ingested_at`` wins). A batch without an end is
    recorded up to its latest row, because the feed may still grow.
    """
    batch = latest_version_per_id(feed.where(_in_batch(start, end)))
    store.write_segment("card_transactions", _batch_name(start, end), batch)
    before = end
    if before is None:
        stored = store.spark.read.schema(CARD_TRANSACTIONS).parquet(store.segment_path("card_transactions", _batch_name(start, end)))
        before = stored.agg(F.max("ingested_at")).first()[0]
    if before is not None:
        ranges = _joined_ranges([*loaded_ranges(store), (start, before)])
        store.replace("load_state", store.spark.createDataFrame(ranges, LOAD_STATE))


def loaded_transactions(store: TableStore) -> DataFrame:
    return latest_version_per_id(store.read_segments("card_transactions", CARD_TRANSACTIONS))


def loaded_through(store: TableStore) -> dt.datetime | None:
    """Up to where the feed is loaded without a gap from its start."""
    return next((before for start, before in loaded_ranges(store) if start is None), None)


def incremental_transaction_load_into(
    spark: SparkSession, root: str, store: TableStore, batches: int = 4, resume: bool = True
) -> DataFrame:
    """Load the feed batch by batch; with ``resume`` a restart skips batches whose whole range is loaded."""
    feed = read_table(spark, root, "card_transactions")
    for start, end in ingestion_batches(feed, batches):
        done = loaded_ranges(store) if resume and end is not None else []
        if any((low is None or (start is not None and low <= start)) and end <= before for low, before in done):
            continue
        load_transaction_batch(store, feed, start, end)
    return loaded_transactions(store)


def incremental_transaction_load(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "transaction_load"))
    incremental_transaction_load_into(spark, root, store)
    # A rerun of the last batch after a restart changes nothing.
    feed = read_table(spark, root, "card_transactions")
    cuts = ingestion_batches(feed, 4)
    if cuts:
        load_transaction_batch(store, feed, *cuts[-1])
    store.replace("card_transactions_compacted", loaded_transactions(store))
    return store.read("card_transactions_compacted")


# ---------------------------------------------------------------- per-account activity upsert

ACTIVITY_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("spend", TX.SUM),
    T.StructField("refunds", TX.SUM),
    T.StructField("first_transaction_date", T.DateType()),
    T.StructField("last_transaction_date", T.DateType()),
    T.StructField("fraud_transactions", T.LongType()),
])


def _null_safe_all(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in TX_COLUMNS])


def _activity_version(store: TableStore) -> tuple[DataFrame | None, list[str]]:
    """The stored totals and the segments already applied to them (one atomic version)."""
    if not store.exists("activity"):
        return None, []
    stored = store.read("activity")
    totals = stored.where(F.col("kind") == "totals").select(*ACTIVITY_SCHEMA.fieldNames())
    applied = [r["segment"] for r in stored.where(F.col("kind") == "ledger").select("segment").collect()]
    return totals, applied


def upsert_activity_batch(store: TableStore, batch: DataFrame, segment: str) -> None:
    """Merge one batch's new distinct rows into the per-account running totals.

    Rows equal to a row applied before are exact copies and are left out, so a
    rerun, another cut of the feed or a batch that has grown adds just what is
    new. Copies share their arrival time, so only seen rows from the batch's own
    time span are read. Accounts not known yet are counted too, for when they
    arrive. The new rows are kept as a ``seen_transactions`` segment. The totals
    and the list of applied segments are written together as one version: a
    segment that a stopped run left behind was not applied and is ignored.
    """
    previous, applied = _activity_version(store)
    spark = batch.sparkSession
    fresh = FR.dedupe_transactions(batch.select(*TX_COLUMNS))
    if applied:
        span = fresh.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        during = F.col("ingested_at").isNull() | F.col("ingested_at").between(F.lit(span[0]), F.lit(span[1]))
        seen = spark.read.schema(CARD_TRANSACTIONS).parquet(*applied).where(F.coalesce(during, F.lit(False)))
        fresh = fresh.alias("b").join(seen.alias("s"), _null_safe_all(fresh.alias("b"), seen.alias("s")), "left_anti")
    path = store.write_segment("seen_transactions", segment, fresh)
    fresh = spark.read.schema(CARD_TRANSACTIONS).parquet(path)
    if fresh.isEmpty():
        return
    delta = TX.account_activity(fresh)
    if previous is None:
        merged = delta
    else:
        merged = previous.alias("o").join(delta.alias("d"), "account_id", "full_outer").select(
            "account_id",
            (F.coalesce("o.transactions", F.lit(0)) + F.coalesce("d.transactions", F.lit(0))).alias("transactions"),
            (F.coalesce("o.spend", F.lit(0)) + F.coalesce("d.spend", F.lit(0))).cast(TX.SUM).alias("spend"),
            (F.coalesce("o.refunds", F.lit(0)) + F.coalesce("d.refunds", F.lit(0))).cast(TX.SUM).alias("refunds"),
            F.least("o.first_transaction_date", "d.first_transaction_date").alias("first_transaction_date"),
            F.greatest("o.last_transaction_date", "d.last_transaction_date").alias("last_transaction_date"),
            (F.coalesce("o.fraud_transactions", F.lit(0)) + F.coalesce("d.fraud_transactions", F.lit(0))).alias(
                "fraud_transactions"
            ),
        )
    totals = merged.select(*[F.col(f.name).cast(f.dataType) for f in ACTIVITY_SCHEMA.fields]).withColumns(
        {"segment": F.lit(None).cast("string"), "kind": F.lit("totals")}
    )
    ledger_rows = [(s,) for s in [*applied, path]]
    ledger = spark.createDataFrame(ledger_rows, "segment string").select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields], "segment", F.lit("ledger").alias("kind")
    )
    store.replace("activity", totals.unionByName(ledger), partition_by=["kind"])


def stored_activity(store: TableStore) -> DataFrame:
    totals, _ = _activity_version(store)
    if totals is None:
        return store.spark.createDataFrame([], ACTIVITY_SCHEMA)
    return totals


def account_activity_upsert_into(spark: SparkSession, root: str, store: TableStore, batches: int = 4) -> DataFrame:
    feed = read_table(spark, root, "card_transactions")
    accounts = read_table(spark, root, "accounts")
    for start, end in ingestion_batches(feed, batches):
        upsert_activity_batch(store, feed.where(_in_batch(start, end)), _batch_name(start, end))
    return TX.activity_for_accounts(stored_activity(store), accounts)


def account_activity_upsert(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "activity"))
    account_activity_upsert_into(spark, root, store)
    # Rerunning the first batch after a restart changes nothing.
    feed = read_table(spark, root, "card_transactions")
    accounts = read_table(spark, root, "accounts")
    cuts = ingestion_batches(feed, 4)
    if cuts:
        upsert_activity_batch(store, feed.where(_in_batch(*cuts[0])), _batch_name(*cuts[0]))
    return TX.activity_for_accounts(stored_activity(store), accounts)
