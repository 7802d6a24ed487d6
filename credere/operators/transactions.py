"""Card transaction reports: spend, statements, arrival latency and activity.

Transactions can arrive twice as exact copies; every report here counts a
distinct row once. Removing copies is a shuffle on all columns; the report's
own aggregation then combines map-side before its (much smaller) shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import broadcast_if_small
from credere.functions.text import category_key
from credere.operators.delinquency import resolve_snapshot_restatements
from credere.operators.fraud import dedupe_transactions

SUM = T.DecimalType(24, 2)


def _positive_sum(amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(SUM)


def _negative_sum(amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(SUM)


def spend_by_category_month(transactions: DataFrame) -> DataFrame:
    """Per (month, normalised category): rows, spend, refunds and distinct accounts."""
    rows = dedupe_transactions(transactions)
    amount = F.col("amount")
    # Group per account first, so distinct accounts are counted without a second distinct pass.
    per_account = rows.groupBy(
        F.trunc("transaction_date", "month").alias("month"),
        category_key(F.col("merchant_category")).alias("category"),
        "account_id",
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.when(amount > 0, amount)).alias("__spend"),
        F.sum(F.when(amount < 0, amount)).alias("__refunds"),
    )
    return per_account.groupBy("month", "category").agg(
        F.sum("transactions").alias("transactions"),
        F.coalesce(F.sum("__spend"), F.lit(0)).cast(SUM).alias("spend"),
        F.coalesce(F.sum("__refunds"), F.lit(0)).cast(SUM).alias("refunds"),
        F.count("account_id").alias("accounts"),
    )


def daily_category_spend(transactions: DataFrame) -> DataFrame:
    """Per (transaction_date, normalised category): rows, net amount, refunds and fraud rows."""
    amount = F.col("amount")
    return transactions.groupBy(
        "transaction_date", category_key(F.col("merchant_category")).alias("category")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(amount).cast(SUM).alias("total_amount"),
        _negative_sum(amount).alias("refund_amount"),
        F.count_if(F.col("fraud_flag")).alias("fraud_transactions"),
    )


def check_activity_dates(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with transactions dated before the account opened: how many and the earliest.

    Transactions are counted per account and day before the join, so a busy account brings a row a day.
    """
    days = dedupe_transactions(transactions).groupBy("account_id", "transaction_date").agg(F.count(F.lit(1)).alias("__rows"))
    opened = accounts.select("account_id", "origination_date")
    early = days.join(opened, "account_id", "inner").where(F.col("transaction_date") < F.col("origination_date"))
    return early.groupBy("account_id", "origination_date").agg(
        F.sum("__rows").alias("early_transactions"),
        F.min("transaction_date").alias("earliest_transaction_date"),
    )


def approx_amount_quantiles_by_category(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of amount per normalised category (rank error under 1% of n)."""
    rows = dedupe_transactions(transactions).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(category_key(F.col("merchant_category")).alias("category")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return agg.select(
        "category", "n",
        *[F.col("__q")[i].cast(T.DecimalType(14, 2)).alias(name) for i, name in enumerate(["p50", "p90", "p99"])],
    )


def approx_daily_active_accounts(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog estimate of distinct accounts (relative error ``rsd``) and exact rows."""
    return transactions.groupBy("transaction_date").agg(
        F.approx_count_distinct("account_id", rsd).alias("active_accounts"),
        F.count(F.lit(1)).alias("transactions"),
    )


def account_monthly_statement(transactions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per (account, month): purchases, refunds, fraud rows and the next month-start snapshot."""
    rows = dedupe_transactions(transactions).where(F.col("account_id").isNotNull())
    amount = F.col("amount")
    monthly = rows.groupBy("account_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        _positive_sum(amount).alias("purchases"),
        _negative_sum(amount).alias("refunds"),
        F.count_if(F.col("fraud_flag")).alias("fraud_transactions"),
    )
    snaps = resolve_snapshot_restatements(snapshots).where(F.col("account_id").isNotNull()).select(
        "account_id",
        F.add_months(F.col("snapshot_date"), -1).alias("month"),
        F.col("balance").alias("snapshot_balance"),
        F.col("delinquency_status").alias("snapshot_status"),
        F.col("snapshot_date"),
    )
    # Only a snapshot on the first day of a month closes the previous month.
    snaps = snaps.where(F.dayofmonth("snapshot_date") == 1).drop("snapshot_date")
    return monthly.join(snaps, ["account_id", "month"], "left")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ingest_latency_profile(transactions: DataFrame) -> DataFrame:
    """Per UTC arrival date: rows and how many days after their purchase date they arrived."""
    rows = dedupe_transactions(transactions)
    arrival = utc_date(F.col("ingested_at"))
    lag = F.datediff(F.col("arrival_date"), F.col("transaction_date"))
    return rows.select(arrival.alias("arrival_date"), "transaction_date").withColumn("lag_days", lag).groupBy(
        "arrival_date"
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("lag_days") <= 0).alias("same_day"),
        F.count_if(F.col("lag_days").between(1, 2)).alias("within_2_days"),
        F.count_if(F.col("lag_days") > 2).alias("late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def account_activity(transactions: DataFrame) -> DataFrame:
    """Running activity per account from distinct transaction rows (no account filter)."""
    amount = F.col("amount")
    return transactions.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        _positive_sum(amount).alias("spend"),
        _negative_sum(amount).alias("refunds"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_if(F.col("fraud_flag")).alias("fraud_transactions"),
    )


def activity_for_accounts(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per non-null account id, zero-filled when the account has no activity."""
    ids = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    joined = ids.join(activity, "account_id", "left")
    zero = F.lit(0)
    return joined.select(
        "account_id",
        F.coalesce("transactions", zero.cast("long")).alias("transactions"),
        F.coalesce("spend", zero.cast(SUM)).alias("spend"),
        F.coalesce("refunds", zero.cast(SUM)).alias("refunds"),
        "first_transaction_date",
        "last_transaction_date",
        F.coalesce("fraud_transactions", zero.cast("long")).alias("fraud_transactions"),
    )


def assign_dense_ids(
    transactions: DataFrame, key: str = "transaction_id", name: str = "dense_id", bucket_bits: int = 20
) -> DataFrame:
    """``key, name``: the 1-based rank of each distinct non-null ``key`` in ascending order.

    No global sort: keys are counted per range bucket (``key >> bucket_bits``),
    a running sum over the small bucket table gives each bucket's offset, and a
    row number within each bucket completes the rank.
    """
    keys = transactions.where(F.col(key).isNotNull()).select(key).distinct()
    keys = keys.withColumn("__bucket", F.shiftright(F.col(key), bucket_bits))
    per_bucket = keys.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # The bucket table has one row per 2^bucket_bits key range in use.
    ordered = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_bucket.select("__bucket", (F.sum("__n").over(ordered) - F.col("__n")).alias("__offset"))
    in_bucket = Window.partitionBy("__bucket").orderBy(key)
    ranked = keys.join(broadcast_if_small(offsets), "__bucket", "inner")
    return ranked.select(key, (F.col("__offset") + F.row_number().over(in_bucket)).cast("long").alias(name))
