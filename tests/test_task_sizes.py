"""Work is cut so that a task's memory and the rows moved stay in bounds. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from credere.functions import windows
from credere.operators import fraud, models, outcomes, quality
from credere.sources.schema import SCHEMAS


@pytest.fixture
def payments(spark):
    values = {"transaction_id": 0, "account_id": 0, "transaction_date": dt.date(2024, 1, 5), "amount": Decimal("10.00"),
              "merchant_category": "Grocery", "fraud_flag": False, "ingested_at": dt.datetime(2024, 1, 6)}
    rows = [{**values, "transaction_id": i, "account_id": i % 7, "amount": Decimal(i % 13), "fraud_flag": i % 13 == 12 and i % 5 > 0} for i in range(200)]
    names = SCHEMAS["card_transactions"].fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in names) for r in [*rows, rows[3]]], SCHEMAS["card_transactions"])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_over_many_rows_run_in_more_tasks(payments, monkeypatch):
    usual = sorted(map(str, fraud.fraud_anomalies(payments).collect()))
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    found = fraud.fraud_anomalies(payments)
    assert "21), REPARTITION_BY_NUM" in plan(found)
    assert sorted(map(str, found.collect())) == usual and len(usual) == 200


def test_outcomes_of_many_rows_run_in_more_tasks(spark, payments, monkeypatch):
    applications, accounts, snapshots = (spark.createDataFrame([], SCHEMAS[n]) for n in ("applications", "accounts", "account_snapshots"))
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 10)
    assert plan(outcomes.underwriting_outcomes(applications, accounts, snapshots, payments)).count("REPARTITION_BY_NUM") >= 4


def test_repeated_keys_are_marked_in_one_move_of_the_table(payments):
    again = payments.union(payments.where("transaction_id < 9").withColumn("merchant_category", F.lit("Other")))
    marked = quality.mark_repeated_keys(again, "transaction_id")
    assert plan(marked).count("Exchange hashpartitioning") == 1
    spread_out = quality.mark_repeated_keys(again, "transaction_id", max_rows_per_key=1)
    assert sorted(map(str, marked.collect())) == sorted(map(str, spread_out.select(*marked.columns).collect()))
    assert marked.where("__repeated").count() == 11


def test_models_of_all_folds_share_their_passes(payments, monkeypatch):
    passes, slopes = [], models._slopes
    monkeypatch.setattr(models, "_slopes", lambda *a: passes.append(len(a[2])) or slopes(*a))
    scored = models.fraud_risk_model(payments).collect()
    assert len(scored) == 200 and all(0 <= r.fraud_score <= 1 for r in scored)
    assert passes[0] == models.DEFAULT_FOLDS and len(passes) < 12
