"""Model jobs: fraud scores for transactions and default probabilities for accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credere.operators import models as M
from credere.sources.tables import read_table


def fraud_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return M.fraud_risk_model(read_table(spark, root, "card_transactions"))


def default_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return M.default_probability_model(
        read_table(spark, root, "accounts"),
        read_table(spark, root, "applications"),
        read_table(spark, root, "applicants"),
        read_table(spark, root, "account_snapshots"),
    )
