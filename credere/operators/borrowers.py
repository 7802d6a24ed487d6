"""Reports that follow applicants through their applications and accounts.

An applicant's applications and accounts are put in one sequence by date, and
running values over it tell what was known when. So no application is ever
paired with an account, however many of both an applicant has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import broadcast_if_small, expand_intervals
from credere.functions.numeric import pct_half_up
from credere.operators.delinquency import STATUS_ORDER, account_delinquency_summary, resolve_snapshot_restatements, status_rank
from credere.operators.fraud import dedupe_transactions
from credere.operators.risk import pd_for_tier
from credere.operators.transactions import SUM, account_activity


def with_tiers(applications: DataFrame, bands: DataFrame, score: str = "fico_score") -> DataFrame:
    """Add ``tiers``: those of all bands containing the score, the lowest band first; null outside every band."""
    points = expand_intervals(bands, "min_score", "max_score", "__score", applications, score)
    ordered = F.sort_array(F.collect_list(F.struct("fico_band_id", "risk_tier")))
    lookup = broadcast_if_small(points.groupBy("__score").agg(ordered["risk_tier"].alias("tiers")))
    return applications.join(lookup, F.col(score) == F.col("__score"), "left").drop("__score")


def _sequence(applications: DataFrame, accounts: DataFrame, bands: DataFrame, account_first: bool) -> tuple[DataFrame, Window]:
    """Banded applications and accounts as rows of one table, and the order of an applicant's rows.

    ``account_first`` says which comes first on the same day.
    """
    banded = with_tiers(applications.select("applicant_id", "application_id", "application_date", "fico_score"), bands)
    opened = accounts.where(F.col("applicant_id").isNotNull()).select(
        "applicant_id", F.col("origination_date").alias("date"), F.lit(not account_first).alias("second"),
        F.lit(None).cast("long").alias("application_id"), F.lit(None).cast("array<string>").alias("tiers"), "account_id", F.lit(1).alias("opened"))
    applied = banded.where(F.col("applicant_id").isNotNull() & F.col("tiers").isNotNull()).select(
        "applicant_id", F.col("application_date").alias("date"), F.lit(account_first).alias("second"),
        "application_id", "tiers", F.lit(None).cast("long").alias("account_id"), F.lit(0).alias("opened"))
    order = Window.partitionBy("applicant_id").orderBy("date", "second", "application_id", "account_id")
    return applied.unionByName(opened), order.rowsBetween(Window.unboundedPreceding, -1)


def tier_transition_matrix(applications: DataFrame, accounts: DataFrame, bands: DataFrame) -> DataFrame:
    """Moves of accounts from one risk tier to another when their applicants apply again.

    Each banded application after an applicant's first moves every account that
    the applicant opened on an earlier day.
    """
    rows, before = _sequence(applications, accounts, bands, account_first=False)
    moved = rows.select(
        "tiers", F.last("tiers", ignorenulls=True).over(before).alias("prior"), F.sum("opened").over(before).alias("accounts"))
    # An account opened on the day of an application comes after it, so only earlier ones are counted.
    moves = moved.where(F.col("tiers").isNotNull() & F.col("prior").isNotNull() & (F.col("accounts") > 0))
    pairs = moves.select(F.explode("prior").alias("from_tier"), "tiers", "accounts").select(
        "from_tier", F.explode("tiers").alias("to_tier"), "accounts")
    counted = pairs.groupBy("from_tier", "to_tier").agg(F.sum("accounts").alias("transitions"))
    leaving = F.sum("transitions").over(Window.partitionBy("from_tier"))
    return counted.withColumn("transition_pct", pct_half_up(F.col("transitions"), leaving))


def tier_at_opening(accounts: DataFrame, applications: DataFrame, bands: DataFrame) -> DataFrame:
    """``account_id, risk_tier``: the tier of the applicant's last banded application up to the day the account opened."""
    rows, before = _sequence(applications, accounts, bands, account_first=False)
    tiered = rows.select("account_id", "opened", F.get(F.last("tiers", ignorenulls=True).over(before), F.lit(0)).alias("risk_tier"))
    return tiered.where((F.col("opened") == 1) & F.col("risk_tier").isNotNull()).drop("opened")


def defaulted_within(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """``account_id, defaulted``: whether an account is 90 or more days past due within ``months`` of its first snapshot.

    Accounts that start so are left out.
    """
    late = F.when(F.col("delinquency_status") == "90+", F.col("snapshot_date"))
    seen = resolve_snapshot_restatements(snapshots).groupBy("account_id").agg(
        F.min("snapshot_date").alias("first"), F.min(late).alias("late"))
    return seen.where(F.col("late").isNull() | (F.col("late") > F.col("first"))).select(
        "account_id", F.coalesce(F.col("late") <= F.add_months("first", months), F.lit(False)).alias("defaulted"))


def pd_backtest(
    accounts: DataFrame, applications: DataFrame, bands: DataFrame, snapshots: DataFrame,
    months: int = 12, pd_by_tier: dict[str, str] | None = None,
) -> DataFrame:
    """Each tier's assigned probability of default beside the share of its accounts that defaulted."""
    tiered = tier_at_opening(accounts, applications, bands)
    counted = tiered.join(defaulted_within(snapshots, months), "account_id").groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("defaulted").alias("observed_defaults"))
    rate = pd_for_tier(F.col("risk_tier"), pd_by_tier)
    return counted.select(
        "risk_tier", rate.alias("pd_rate"), "accounts", (F.col("accounts") * rate).cast("decimal(24,2)").alias("expected_defaults"),
        "observed_defaults", pct_half_up(F.col("observed_defaults"), F.col("accounts")).alias("observed_rate_pct"))


def applicant_risk_profile(
    applicants: DataFrame, applications: DataFrame, accounts: DataFrame, snapshots: DataFrame, transactions: DataFrame, bands: DataFrame,
) -> DataFrame:
    """One row per applicant: applications, latest score and decision, accounts, exposure, delinquency and card activity.

    Everything is brought to one row per account, then to one per applicant,
    before it is joined, so nothing counts twice.
    """
    latest = F.max_by(F.struct("application_date", "fico_score", "decision_status"), F.struct("application_date", "application_id"))
    applied = applications.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("applications"), latest.alias("latest")).select("applicant_id", "applications", "latest.*")
    status = account_delinquency_summary(snapshots).select("account_id", status_rank(F.col("latest_status")).alias("status"))
    activity = account_activity(dedupe_transactions(transactions)).select("account_id", "spend", "fraud_transactions")
    held = accounts.where(F.col("applicant_id").isNotNull()).join(status, "account_id", "left").join(activity, "account_id", "left")
    per_applicant = held.groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("current_balance").cast(SUM).alias("total_balance"),
        F.sum("credit_limit").cast(SUM).alias("total_limit"), F.max("status").alias("status"),
        F.sum("spend").cast(SUM).alias("spend"), F.sum("fraud_transactions").alias("fraud_transactions"))
    joined = applicants.select("applicant_id").join(with_tiers(applied, bands), "applicant_id", "left").join(per_applicant, "applicant_id", "left")
    labels = F.array(*map(F.lit, STATUS_ORDER))

    def or_zero(name: str, kind: T.DataType | str = "long") -> Column:
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    return joined.select(
        "applicant_id", or_zero("applications"), F.col("application_date").alias("latest_application_date"),
        F.col("fico_score").alias("latest_fico_score"), F.col("decision_status").alias("latest_decision"), F.get("tiers", F.lit(0)).alias("risk_tier"),
        or_zero("accounts"), "total_balance", "total_limit", F.get(labels, F.col("status")).alias("worst_status"),
        or_zero("spend", SUM), or_zero("fraud_transactions"))
