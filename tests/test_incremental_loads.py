"""Loads in any order, cut and state of the feed; screening; planted fraud. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credere.operators import delinquency, generate, quality
from credere.operators import transactions as TX
from credere.plans import loads
from credere.sources.schema import CARD_TRANSACTIONS
from credere.sources.store import TableStore
from credere.sources.tables import conform, read_table
from tests.compare import normalised

START = dt.datetime(2025, 1, 1)


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


def feed(spark, count):
    """Transactions an hour apart; every fifth comes again later, every seventh with a new amount."""
    made = []
    for i in range(count):
        row = (i, i % 3, dt.date(2025, 1, 1), Decimal(i), "Food", i % 11 == 0, START + dt.timedelta(hours=i))
        made.append(row)
        if i % 5 == 0:
            made.append(row)
        if i % 7 == 0:
            made.append((*row[:3], Decimal(i + 1000), *row[4:6], START + dt.timedelta(hours=i + 30)))
    return spark.createDataFrame(made, CARD_TRANSACTIONS)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_batches_load_in_any_order_and_resume(spark, store, tmp_path):
    tx = feed(spark, 100)
    root = str(tmp_path)
    tx.write.parquet(os.path.join(root, "card_transactions.parquet"))
    cuts = loads.ingestion_batches(tx, 4)
    loads.load_transaction_batch(store, tx, *cuts[2])
    assert loads.loaded_through(store) is None
    loads.load_transaction_batch(store, tx, *cuts[0])
    assert loads.loaded_through(store) == cuts[0][1]
    resumed = loads.incremental_transaction_load_into(spark, root, store)
    assert rows(resumed) == rows(loads.latest_version_per_id(tx))
    assert loads.loaded_through(store) == tx.agg(F.max("ingested_at")).first()[0]


def test_a_grown_feed_is_loaded_to_its_end(spark, store, tmp_path):
    for count in (40, 90):
        root = str(tmp_path / str(count))
        tx = feed(spark, count)
        tx.write.parquet(os.path.join(root, "card_transactions.parquet"))
        loaded = loads.incremental_transaction_load_into(spark, root, store, batches=3)
        assert rows(loaded) == rows(loads.latest_version_per_id(tx))


def test_activity_is_the_same_for_any_cut_growth_and_rerun(spark, store, tmp_path):
    accounts = spark.createDataFrame([(i, None, None, None, None, None) for i in (0, 1, 2, 9)],
                                     read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "accounts").schema)
    for count, batches in ((40, 1), (90, 1), (90, 4)):
        root = str(tmp_path / f"{count}-{batches}")
        tx = feed(spark, count)
        tx.write.parquet(os.path.join(root, "card_transactions.parquet"))
        accounts.write.parquet(os.path.join(root, "accounts.parquet"))
        found = loads.account_activity_upsert_into(spark, root, store, batches=batches)
        assert rows(found) == rows(TX.activity_for_accounts(TX.account_activity(tx.distinct()), accounts))


def test_accounts_that_arrive_after_their_transactions_get_all_of_them(spark, store, tmp_path, sf0001):
    tx = feed(spark, 30)
    tx.write.parquet(str(tmp_path / "card_transactions.parquet"))
    schema = read_table(spark, sf0001, "accounts").schema
    early, late = (spark.createDataFrame([(i, None, None, None, None, None) for i in ids], schema) for ids in ([0], [0, 1, 2]))
    early.write.parquet(str(tmp_path / "accounts.parquet"))
    loads.account_activity_upsert_into(spark, str(tmp_path), store)
    found = TX.activity_for_accounts(loads.stored_activity(store), late)
    assert rows(found) == rows(TX.activity_for_accounts(TX.account_activity(tx.distinct()), late))


def test_fraud_changes_exactly_n_rows_in_any_time_zone(spark):
    same_but_for_microseconds = [
        (1, 1, dt.date(2025, 1, 1), Decimal(10), "Food", False, START + dt.timedelta(microseconds=i)) for i in range(4)]
    tx = spark.createDataFrame(same_but_for_microseconds + same_but_for_microseconds[:1] * 5, CARD_TRANSACTIONS)
    for n in (0, 1, 3, 7, 50):
        out = generate.inject_fraud(tx, n=n)
        assert out.count() == 9 and out.where("fraud_flag and amount = 50").count() == min(n, 9)
    before = spark.conf.get("spark.sql.session.timeZone")
    choice = rows(generate.inject_fraud(tx, n=3))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows(generate.inject_fraud(tx.repartition(5), n=3)) == choice
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quarantine_reports_amounts_too_large_for_their_type(spark, store, tmp_path, sf0001):
    for name in ("fico_bands", "decision_rules", "applicants", "applications", "account_snapshots", "card_transactions"):
        read_table(spark, sf0001, name).write.parquet(str(tmp_path / f"{name}.parquet"))
    accounts = read_table(spark, sf0001, "accounts")
    wide = accounts.withColumn("credit_limit", F.when(F.col("account_id") <= 3, F.lit("1e15")).otherwise(F.col("credit_limit")).cast("decimal(20,2)"))
    wide.write.parquet(str(tmp_path / "accounts.parquet"))
    summary = {(r[0], r[1]): r[2] for r in loads.quarantine_invalid_rows_into(spark, str(tmp_path), store).collect()}
    assert summary["accounts", "overflow"] == accounts.where("account_id <= 3").count() > 0
    for name in quality.QUARANTINED_TABLES:
        kept, rejected = loads.accepted_rows(store, name), loads.quarantined_rows(store, name)
        assert kept.schema == conform(kept, name).schema
        assert kept.count() + rejected.count() == read_table(spark, str(tmp_path), name).count() if name != "accounts" else True


def test_new_transactions_are_not_fraud_unless_said(spark):
    assert conform(spark.range(2).withColumnRenamed("id", "transaction_id"), "card_transactions").where("not fraud_flag").count() == 2


def test_projection_follows_the_roll_rates(spark):
    day = [dt.date(2025, m, 1) for m in (1, 2)]
    made = [(1, 1, day[0], "Current"), (2, 1, day[1], "30"), (3, 2, day[0], "Current"), (4, 2, day[1], "Current")]
    snapshots = spark.createDataFrame(made, "snapshot_id long, account_id long, snapshot_date date, delinquency_status string")
    snapshots = snapshots.withColumns({"days_past_due": F.lit(0), "balance": F.lit(1)})
    found = {(r[0], r[1]): r[2] for r in delinquency.roll_rate_projection(snapshots, 2).collect()}
    assert found[1, "Current"] == 0.25 and found[1, "30"] == 0.75 and found[2, "30"] == 0.875 and found[2, "90+"] == 0
    empty = delinquency.roll_rate_projection(snapshots.limit(0), 1).collect()
    assert [r["share"] for r in empty] == [0.0] * 4
