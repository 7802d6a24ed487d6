"""Seeded stand-in portfolio generation.

Every generator is a set-based Spark job: rows come from ``spark.range`` or
from the rows of a parent table, and every random value is a keyed draw on
(seed, column, row key) from ``credere.functions.draws``. The same inputs and
seed therefore give the same rows on any cluster and partitioning. Ids are
computed, not counted: a child id is derived from its parent id, offset by
the largest id already stored, so no global sort or single task is needed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import MAX_BROADCAST_ROWS
from credere.functions.draws import choice, pick, rounded, seeded_tag, uniform_decimal
from credere.sources.schema import MONEY, PERCENT, RATIO

# Value lists the stand-in portfolio draws from, each value equally likely.
STATES = ["LA", "TX", "FL", "GA", "AL"]
EMPLOYMENT = ["Salaried", "Self-Employed", "Contract", "Unemployed"]
INCOME_BANDS = ["Low", "Moderate", "High", "Very High"]
SNAPSHOT_STATUSES = ["Current", "30", "60", "90+"]
CATEGORIES = ["Retail", "Travel", "Food", "Electronics", "Utilities"]


def _offset(existing: DataFrame | None, id_col: str) -> Column:
    if existing is None:
        return F.lit(0).cast("long")
    return F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0).cast("long"))


def generate_applicants(spark: SparkSession, n: int = 500, seed: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """``n`` applicants with ids after the largest stored id; uniform state, employment, band; tenure 0-15."""
    ids = spark.range(1, n + 1).select((F.col("id") + _offset(existing, "applicant_id")).alias("applicant_id"))
    k = F.col("applicant_id")
    return ids.select(
        "applicant_id",
        choice(seeded_tag("state", seed), k, STATES).alias("state"),
        choice(seeded_tag("emp", seed), k, EMPLOYMENT).alias("employment_type"),
        uniform_decimal(seeded_tag("tenure", seed), k, "0", "15", 2, PERCENT).alias("tenure_years"),
        choice(seeded_tag("band", seed), k, INCOME_BANDS).alias("income_band"),
    )


def generate_applications(
    applicants: DataFrame, as_of: dt.date, seed: int = 0, existing: DataFrame | None = None
) -> DataFrame:
    """One undecided application per distinct non-null applicant id, dated up to a year before ``as_of``."""
    people = applicants.where(F.col("applicant_id").isNotNull()).select("applicant_id").distinct()
    k = F.col("applicant_id")
    days_back = rounded(seeded_tag("appd", seed), k, 365).cast("int")
    return people.select(
        (k + _offset(existing, "application_id")).alias("application_id"),
        "applicant_id",
        F.date_sub(F.lit(as_of), days_back).alias("application_date"),
        uniform_decimal(seeded_tag("req", seed), k, "5000", "30000", 2, MONEY).alias("requested_amount"),
        (F.lit(300) + rounded(seeded_tag("fico", seed), k, 550)).cast("int").alias("fico_score"),
        uniform_decimal(seeded_tag("inc", seed), k, "20000", "110000", 2, MONEY).alias("income"),
        uniform_decimal(seeded_tag("dti", seed), k, "0", "60", 2, PERCENT).alias("dti_ratio"),
        F.lit(None).cast("string").alias("decision_status"),
        F.lit(None).cast("string").alias("decision_reason_code"),
    )


def originate_accounts(applications: DataFrame, seed: int = 0, existing: DataFrame | None = None) -> DataFrame:
    """One account per application decided exactly ``Approved``, opened on the application date."""
    approved = applications.where(F.col("decision_status") == "Approved")
    k = F.col("application_id")
    return approved.select(
        (k + _offset(existing, "account_id")).alias("account_id"),
        "applicant_id",
        F.col("application_date").alias("origination_date"),
        uniform_decimal(seeded_tag("lim", seed), k, "5000", "25000", 2, MONEY).alias("credit_limit"),
        uniform_decimal(seeded_tag("bal", seed), k, "0", "15000", 2, MONEY).alias("current_balance"),
        uniform_decimal(seeded_tag("util", seed), k, "0", "1", 4, RATIO).alias("utilization_ratio"),
    )


def generate_snapshots(
    accounts: DataFrame, as_of: dt.date, seed: int = 0, months: int = 12, existing: DataFrame | None = None
) -> DataFrame:
    """``months`` monthly snapshots per account ending at ``as_of``'s month, with random status and drift."""
    rows = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", "current_balance", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("m")
    )
    sid = (F.col("account_id") * months + F.col("m") + _offset(existing, "snapshot_id")).alias("snapshot_id")
    k = F.col("account_id") * months + F.col("m")
    # 1 + u with u uniform on [0, 0.1) in steps of 0.000001.
    drift = (F.lit(1) + pick(seeded_tag("drift", seed), k, 100_000) * F.lit(Decimal("0.000001"))).cast(
        T.DecimalType(7, 6)
    )
    balance = F.round(F.col("current_balance") * drift, 2).cast(MONEY)
    return rows.select(
        sid,
        "account_id",
        F.add_months(F.trunc(F.lit(as_of), "month"), -F.col("m")).alias("snapshot_date"),
        choice(seeded_tag("dq", seed), k, SNAPSHOT_STATUSES).alias("delinquency_status"),
        rounded(seeded_tag("dpd", seed), k, 120).cast("int").alias("days_past_due"),
        balance.alias("balance"),
    )


def generate_transactions(
    accounts: DataFrame, as_of: dt.date, seed: int = 0, per_account: int = 50, existing: DataFrame | None = None
) -> DataFrame:
    """``per_account`` purchases per account, up to 180 days before ``as_of``; amounts 10-510; no fraud."""
    rows = accounts.where(F.col("account_id").isNotNull()).select(
        "account_id", F.explode(F.sequence(F.lit(0), F.lit(per_account - 1))).alias("j")
    )
    k = F.col("account_id") * per_account + F.col("j")
    return rows.select(
        (k + _offset(existing, "transaction_id")).alias("transaction_id"),
        "account_id",
        F.date_sub(F.lit(as_of), rounded(seeded_tag("txd", seed), k, 180).cast("int")).alias("transaction_date"),
        uniform_decimal(seeded_tag("amt", seed), k, "10", "510", 2, MONEY).alias("amount"),
        choice(seeded_tag("mcc", seed), k, CATEGORIES).alias("merchant_category"),
        F.lit(False).alias("fraud_flag"),
    )


def inject_fraud(transactions: DataFrame, n: int = 50, factor: int = 5, seed: int = 0) -> DataFrame:
    """Multiply the amounts of min(n, rows) uniformly chosen rows by ``factor`` and flag them as fraud.

    Each row gets a draw keyed on its typed content, so the choice depends
    neither on partitioning nor on the session's time zone. The ``n`` smallest
    draws come from a top-k. Only rows with a chosen draw are numbered: exact
    copies share a draw, and no more of them change than were chosen. All other
    rows stay where they are.
    """
    cols = transactions.columns
    typed = [F.unix_micros(c) if kind == "timestamp" else F.col(c) for c, kind in transactions.dtypes]
    text = F.concat_ws("|", *[F.coalesce(x.cast("string"), F.lit("\\N")) for x in typed])
    keyed = transactions.withColumn("__draw", F.md5(F.concat(F.lit(f"fraud{seed}:"), text)))
    drawn = keyed.select("__draw").orderBy("__draw").limit(n)
    chosen = drawn.groupBy(F.col("__draw").alias("__drawn")).agg(F.count(F.lit(1)).alias("__take"))
    chosen = F.broadcast(chosen) if n <= MAX_BROADCAST_ROWS else chosen
    same = F.col("__draw") == F.col("__drawn")
    others = keyed.join(chosen, same, "left_anti").withColumn("__hit", F.lit(False))
    number = F.row_number().over(Window.partitionBy("__draw").orderBy(F.lit(1)))
    candidates = keyed.join(chosen, same).withColumn("__hit", number <= F.col("__take")).drop("__drawn", "__take")
    marked = others.unionByName(candidates)
    hit = F.col("__hit")
    out = marked.withColumns({
        "amount": F.when(hit, (F.col("amount") * F.lit(factor)).cast(MONEY)).otherwise(F.col("amount")),
        "fraud_flag": F.when(hit, F.lit(True)).otherwise(F.col("fraud_flag")),
    })
    return out.select(*cols)
