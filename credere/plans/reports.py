"""Read-only report jobs over the portfolio tables stored under ``root``.

Each job takes ``(spark, root)``, reads only the tables it needs with their
declared types (so scans are pruned to the columns used) and returns a lazy
DataFrame for the caller to show, collect or write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from credere.operators import applicants as AP
from credere.operators import borrowers as B
from credere.operators import delinquency as D
from credere.operators import fraud as FR
from credere.operators import losses as L
from credere.operators import outcomes as O
from credere.operators import quality as Q
from credere.operators import risk as R
from credere.operators import transactions as TX
from credere.operators import underwriting as U
from credere.sources.schema import TABLES
from credere.sources.tables import read_raw, read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# ---------------------------------------------------------------- underwriting

def assign_risk_tier(spark: SparkSession, root: str) -> DataFrame:
    apps, bands = _t(spark, root, "applications", "fico_bands")
    return U.assign_risk_tier(apps, bands)


def evaluate_rules(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.evaluate_rules(apps, rules)


def apply_decisions(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.apply_decisions(apps, rules)


def apply_decisions_as_of(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.apply_decisions_as_of(apps, rules)


def decision_audit(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.decision_audit(apps, rules)


def decision_audit_as_of(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.decision_audit_as_of(apps, rules)


def decision_rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    (rules,) = _t(spark, root, "decision_rules")
    return U.decision_rule_coverage(rules)


def policy_change_impact(spark: SparkSession, root: str) -> DataFrame:
    apps, rules = _t(spark, root, "applications", "decision_rules")
    return U.policy_change_impact(apps, rules)


def approval_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    apps, bands = _t(spark, root, "applications", "fico_bands")
    return U.approval_rate_by_tier(apps, bands)


def approval_rate_stability(spark: SparkSession, root: str) -> DataFrame:
    apps, bands = _t(spark, root, "applications", "fico_bands")
    return U.approval_rate_stability(apps, bands)


def decision_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    (apps,) = _t(spark, root, "applications")
    return U.decision_mix_by_month(apps)


# ---------------------------------------------------------------- risk

def assign_pd(spark: SparkSession, root: str) -> DataFrame:
    apps, bands = _t(spark, root, "applications", "fico_bands")
    return R.assign_pd(apps, bands)


def portfolio_risk_view(spark: SparkSession, root: str) -> DataFrame:
    acc, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return R.portfolio_risk_view(acc, apps, bands)


def expected_loss(spark: SparkSession, root: str) -> DataFrame:
    acc, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return R.expected_loss(acc, apps, bands)


def expected_loss_from_view(spark: SparkSession, root: str) -> DataFrame:
    return R.expected_loss_from_view(portfolio_risk_view(spark, root))


def exposure_by_tier(spark: SparkSession, root: str) -> DataFrame:
    acc, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return R.exposure_by_tier(acc, apps, bands)


def utilization_by_tier(spark: SparkSession, root: str) -> DataFrame:
    acc, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return R.utilization_by_tier(acc, apps, bands)


def total_exposure(spark: SparkSession, root: str) -> DataFrame:
    (acc,) = _t(spark, root, "accounts")
    return R.total_exposure(acc)


def risk_by_segment(spark: SparkSession, root: str) -> DataFrame:
    acc, apps, bands, people = _t(spark, root, "accounts", "applications", "fico_bands", "applicants")
    return R.risk_by_segment(acc, apps, bands, people)


def top_exposures(spark: SparkSession, root: str) -> DataFrame:
    (acc,) = _t(spark, root, "accounts")
    return R.top_exposures(acc)


def multi_application_accounts(spark: SparkSession, root: str) -> DataFrame:
    acc, apps = _t(spark, root, "accounts", "applications")
    return R.multi_application_accounts(acc, apps)


def utilization_mismatch(spark: SparkSession, root: str) -> DataFrame:
    (acc,) = _t(spark, root, "accounts")
    return R.utilization_mismatch(acc)


def standardize_applicants(spark: SparkSession, root: str) -> DataFrame:
    (people,) = _t(spark, root, "applicants")
    return AP.standardize_applicants(people)


# ---------------------------------------------------------------- delinquency

def delinquency_roll(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.delinquency_roll(snaps)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.latest_snapshot(snaps)


def delinquency_distribution(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.delinquency_distribution(snaps)


def roll_rate_matrix(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.roll_rate_matrix(snaps)


def delinquency_trend(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.delinquency_trend(snaps)


def snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.snapshot_gaps(snaps)


def stale_accounts(spark: SparkSession, root: str) -> DataFrame:
    acc, snaps = _t(spark, root, "accounts", "account_snapshots")
    return D.stale_accounts(acc, snaps)


def vintage_delinquency(spark: SparkSession, root: str) -> DataFrame:
    acc, snaps = _t(spark, root, "accounts", "account_snapshots")
    return D.vintage_delinquency(acc, snaps)


def account_delinquency_summary(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.account_delinquency_summary(snaps)


def roll_rate_projection(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.roll_rate_projection(snaps)


def balance_utilization_trend(spark: SparkSession, root: str) -> DataFrame:
    snaps, acc = _t(spark, root, "account_snapshots", "accounts")
    return D.balance_utilization_trend(snaps, acc)


# ---------------------------------------------------------------- card transactions

def fraud_anomalies(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return FR.fraud_anomalies(tx)


def fraud_alert_volume(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return FR.fraud_alert_volume(tx)


def fraud_detector_evaluation(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return FR.fraud_detector_evaluation(tx)


def spend_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return TX.spend_by_category_month(tx)


def check_activity_dates(spark: SparkSession, root: str) -> DataFrame:
    tx, acc = _t(spark, root, "card_transactions", "accounts")
    return TX.check_activity_dates(tx, acc)


def approx_amount_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return TX.approx_amount_quantiles_by_category(tx)


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return TX.approx_daily_active_accounts(tx)


def account_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    tx, snaps = _t(spark, root, "card_transactions", "account_snapshots")
    return TX.account_monthly_statement(tx, snaps)


def ingest_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return TX.ingest_latency_profile(tx)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return TX.assign_dense_ids(tx)


# ---------------------------------------------------------------- integrity

def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_primary_keys({n: read_table(spark, root, n) for n in TABLES})


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_foreign_keys({n: read_table(spark, root, n) for n in TABLES})


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null({n: read_table(spark, root, n) for n in TABLES})


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_domains({n: read_raw(spark, root, n) for n in TABLES})


def portfolio_loss_distribution(spark: SparkSession, root: str) -> DataFrame:
    accounts, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return L.portfolio_loss_distribution(accounts, apps, bands)


def delinquency_episodes(spark: SparkSession, root: str) -> DataFrame:
    (snaps,) = _t(spark, root, "account_snapshots")
    return D.delinquency_episodes(snaps)


def score_mix_drift(spark: SparkSession, root: str) -> DataFrame:
    apps, bands = _t(spark, root, "applications", "fico_bands")
    return U.score_mix_drift(apps, bands)


# ---------------------------------------------------------------- borrowers over time

def tier_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    apps, accounts, bands = _t(spark, root, "applications", "accounts", "fico_bands")
    return B.tier_transition_matrix(apps, accounts, bands)


def pd_backtest(spark: SparkSession, root: str) -> DataFrame:
    accounts, apps, bands, snaps = _t(spark, root, "accounts", "applications", "fico_bands", "account_snapshots")
    return B.pd_backtest(accounts, apps, bands, snaps)


def applicant_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    tables = _t(spark, root, "applicants", "applications", "accounts", "account_snapshots", "card_transactions", "fico_bands")
    return B.applicant_risk_profile(*tables)


def lifetime_default_curve(spark: SparkSession, root: str) -> DataFrame:
    accounts, apps, bands, snaps = _t(spark, root, "accounts", "applications", "fico_bands", "account_snapshots")
    return O.lifetime_default_curve(accounts, apps, bands, snaps)


def underwriting_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return O.underwriting_outcomes(*_t(spark, root, "applications", "accounts", "account_snapshots", "card_transactions"))


def policy_cutoff_tradeoff(spark: SparkSession, root: str) -> DataFrame:
    return O.policy_cutoff_tradeoff(*_t(spark, root, "applications", "accounts", "account_snapshots"))


def recalibrate_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return O.recalibrate_score_bands(*_t(spark, root, "applications", "accounts", "account_snapshots"))


# ---------------------------------------------------------------- early warnings

def early_delinquency_alert(spark: SparkSession, root: str) -> DataFrame:
    accounts, snaps = _t(spark, root, "accounts", "account_snapshots")
    return D.early_delinquency_alert(accounts, snaps)


def merchant_category_fraud_rate(spark: SparkSession, root: str) -> DataFrame:
    (tx,) = _t(spark, root, "card_transactions")
    return FR.merchant_category_fraud_rate(tx)


def exposure_at_default_projection(spark: SparkSession, root: str) -> DataFrame:
    accounts, apps, bands = _t(spark, root, "accounts", "applications", "fico_bands")
    return R.exposure_at_default_projection(accounts, apps, bands)
