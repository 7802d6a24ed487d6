"""Hot-key splitting and streaming jobs give the same rows as the plain batch jobs."""

from pyspark.sql import functions as F

from credere.operators import delinquency as D
from credere.operators import fraud as FR
from credere.plans import loads, reports
from credere.sources.tables import read_table
from credere.streaming import transactions as streams
from tests.compare import normalised


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


def test_fraud_window_split_for_hot_accounts_matches_plain(spark, sf0001):
    tx = read_table(spark, sf0001, "card_transactions")
    plain = FR.fraud_anomalies(tx)
    # Every account above 40 rows is treated as hot and cut into chunks of 50 positions.
    split = FR.fraud_anomalies(tx, max_rows_per_account=40, chunk_rows=50)
    assert rows(split) == rows(plain)


def test_roll_split_for_hot_accounts_matches_plain(spark, sf0001):
    snaps = read_table(spark, sf0001, "account_snapshots")
    assert rows(D.delinquency_roll(snaps, max_rows_per_account=3, chunk_rows=4)) == rows(D.delinquency_roll(snaps))


def test_stream_fraud_scoring_equals_batch(spark, sf0001):
    streamed = streams.stream_fraud_scoring(spark, sf0001)
    assert rows(streamed) == rows(reports.fraud_anomalies(spark, sf0001))


def test_stream_ingest_keeps_each_distinct_row_once(spark, sf0001):
    streamed = streams.stream_transaction_ingest(spark, sf0001)
    batch = read_table(spark, sf0001, "card_transactions").distinct()
    assert rows(streamed) == rows(batch)


def test_stream_daily_spend_equals_batch(spark, sf0001):
    from credere.operators.transactions import daily_category_spend

    streamed = streams.stream_daily_category_spend(spark, sf0001)
    batch = daily_category_spend(read_table(spark, sf0001, "card_transactions").distinct())
    assert rows(streamed.select(*batch.columns)) == rows(batch)


def test_incremental_load_is_latest_row_per_id(spark, sf0001):
    loaded = loads.incremental_transaction_load(spark, sf0001)
    tx = read_table(spark, sf0001, "card_transactions")
    assert loaded.count() == tx.select("transaction_id").distinct().count()
    assert rows(loaded) == rows(loads.latest_version_per_id(tx))


def test_activity_upsert_equals_one_pass(spark, sf0001):
    from credere.operators import transactions as TX

    upserted = loads.account_activity_upsert(spark, sf0001)
    tx = read_table(spark, sf0001, "card_transactions").distinct()
    acc = read_table(spark, sf0001, "accounts")
    known = acc.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    expected = TX.activity_for_accounts(TX.account_activity(tx.join(known, "account_id", "left_semi")), acc)
    assert rows(upserted) == rows(expected)
