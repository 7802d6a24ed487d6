"""Portfolio risk: probability of default, exposure and expected loss.

Accounts carry no application id, so they reach a risk tier through every
banded application of their applicant: an applicant with two applications
counts the account twice. Aggregate reports therefore never materialise the
account x application pairs. They count applications per (applicant, tier)
first and weight each account by that count, which gives the same totals
while keeping at most one row per (account, tier) however many applications
an applicant has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.numeric import dec, ratio_half_up
from credere.functions.text import state_code
from credere.operators.underwriting import assign_risk_tier
from credere.sources.policy import DEFAULT_LGD, DEFAULT_PD_BY_TIER
from credere.sources.schema import RATE

EL_ROUNDED = T.DecimalType(22, 2)
EL_EXACT = T.DecimalType(22, 6)


def pd_for_tier(tier: Column, pd_by_tier: dict[str, str] | None = None) -> Column:
    """Probability of default of a tier as ``decimal(3,2)``; null for an unknown tier."""
    pd_by_tier = pd_by_tier or DEFAULT_PD_BY_TIER
    expr = None
    for name, rate in pd_by_tier.items():
        value = F.lit(Decimal(rate)).cast(RATE)
        expr = F.when(tier == name, value) if expr is None else expr.when(tier == name, value)
    return expr.otherwise(F.lit(None).cast(RATE))


def assign_pd(applications: DataFrame, bands: DataFrame, pd_by_tier: dict[str, str] | None = None) -> DataFrame:
    """``application_id, applicant_id, risk_tier, pd_rate`` for every banded application row."""
    banded = assign_risk_tier(applications.select("application_id", "applicant_id", "fico_score"), bands)
    return banded.select(
        "application_id", "applicant_id", "risk_tier", pd_for_tier(F.col("risk_tier"), pd_by_tier).alias("pd_rate")
    )


def latest_banded_application(applications: DataFrame, bands: DataFrame) -> DataFrame:
    """``applicant_id, risk_tier`` of each applicant's last banded application (then the greatest id, then the lowest band)."""
    tiers = bands.select("min_score", "max_score", F.struct("fico_band_id", "risk_tier").alias("risk_tier"))
    banded = assign_risk_tier(applications.where(F.col("applicant_id").isNotNull()), tiers)
    last = F.struct("application_date", "application_id", -F.col("risk_tier.fico_band_id"))
    return banded.groupBy("applicant_id").agg(F.max_by("risk_tier.risk_tier", last).alias("risk_tier"))


def portfolio_risk_view(
    accounts: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    lgd: str = DEFAULT_LGD,
    pd_by_tier: dict[str, str] | None = None,
) -> DataFrame:
    """One row per account and banded application of its applicant, with PD and LGD."""
    pds = assign_pd(applications, bands, pd_by_tier)
    acc = accounts.select("account_id", "applicant_id", "current_balance")
    return acc.join(pds, "applicant_id", "inner").select(
        "account_id", "application_id", "applicant_id", "risk_tier", "current_balance", "pd_rate",
        dec(lgd, 3, 2).alias("lgd_rate"),
    )


def expected_loss(
    accounts: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    lgd: str = DEFAULT_LGD,
    pd_by_tier: dict[str, str] | None = None,
) -> DataFrame:
    """Balance x PD x LGD per (account, application), exact then rounded half up once to cents."""
    view = portfolio_risk_view(accounts, applications, bands, lgd, pd_by_tier)
    product = F.col("current_balance") * F.col("pd_rate") * F.col("lgd_rate")
    return view.select(
        "account_id", "application_id", F.col("current_balance").alias("ead"), "pd_rate", "lgd_rate",
        F.round(product, 2).cast(EL_ROUNDED).alias("expected_loss"),
    )


def expected_loss_from_view(view: DataFrame) -> DataFrame:
    """Unrounded expected loss read row by row from a portfolio risk view."""
    product = F.col("current_balance") * F.col("pd_rate") * F.col("lgd_rate")
    return view.select(
        "account_id", "application_id", F.col("current_balance").alias("ead"), "pd_rate", "lgd_rate",
        product.cast(EL_EXACT).alias("expected_loss"),
    )


def applications_per_tier(applications: DataFrame, bands: DataFrame) -> DataFrame:
    """``applicant_id, risk_tier, n_applications`` over banded applications with a non-null applicant."""
    apps = applications.select("applicant_id", "fico_score").where(F.col("applicant_id").isNotNull())
    return assign_risk_tier(apps, bands).groupBy("applicant_id", "risk_tier").agg(
        F.count(F.lit(1)).alias("n_applications")
    )


def accounts_by_tier(accounts: DataFrame, applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Each account with every tier its applicant's applications fall in, and how many applications do."""
    return accounts.join(applications_per_tier(applications, bands), "applicant_id", "inner")


def _weighted_sum(col: str) -> Column:
    return F.sum(F.col(col) * F.col("n_applications"))


def _weighted_count(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("n_applications")).otherwise(0)).cast("long")


def exposure_by_tier(accounts: DataFrame, applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Accounts, total balance and mean stored utilization per tier, counting each account per application."""
    joined = accounts_by_tier(
        accounts.select("account_id", "applicant_id", "current_balance", "utilization_ratio"), applications, bands
    )
    util_n = _weighted_count(F.col("utilization_ratio").isNotNull())
    return joined.groupBy("risk_tier").agg(
        _weighted_count(F.col("account_id").isNotNull()).alias("account_count"),
        _weighted_sum("current_balance").cast(T.DecimalType(24, 2)).alias("total_exposure"),
        ratio_half_up(_weighted_sum("utilization_ratio"), util_n, 4, 6, num_scale=4).alias("avg_utilization"),
    )


def exposure_at_default_projection(accounts: DataFrame, applications: DataFrame, bands: DataFrame, ccf: str = "0.75") -> DataFrame:
    """Balance per tier plus the share ``ccf`` of the unused limit, which borrowers tend to draw before they default.

    Accounts count once for each application, as in ``exposure_by_tier``; those without a balance add no amounts.
    """
    joined = accounts_by_tier(accounts.select("applicant_id", "current_balance", "credit_limit"), applications, bands)
    unused = F.greatest(F.coalesce(F.col("credit_limit") - F.col("current_balance"), F.lit(0)), F.lit(0))
    sums = joined.withColumn("unused", F.when(F.col("current_balance").isNotNull(), unused)).groupBy("risk_tier").agg(
        F.sum("n_applications").alias("account_count"),
        _weighted_sum("current_balance").cast(T.DecimalType(24, 2)).alias("drawn_balance"),
        _weighted_sum("unused").cast(T.DecimalType(24, 2)).alias("unused_limit"))
    projected = F.col("drawn_balance") + F.col("unused_limit") * F.lit(Decimal(ccf))
    return sums.withColumn("projected_ead", F.round(projected, 2).cast(T.DecimalType(24, 2)))


def utilization_by_tier(accounts: DataFrame, applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Mean stored utilization and balance-weighted utilization (sum balance / sum limit) per tier."""
    joined = accounts_by_tier(
        accounts.select("applicant_id", "current_balance", "credit_limit", "utilization_ratio"), applications, bands
    )
    both = F.col("current_balance").isNotNull() & F.col("credit_limit").isNotNull()
    util_n = _weighted_count(F.col("utilization_ratio").isNotNull())
    bal = F.sum(F.when(both, F.col("current_balance") * F.col("n_applications")))
    lim = F.sum(F.when(both, F.col("credit_limit") * F.col("n_applications")))
    return joined.groupBy("risk_tier").agg(
        ratio_half_up(_weighted_sum("utilization_ratio"), util_n, 4, 6, num_scale=4).alias("avg_utilization"),
        ratio_half_up(bal, lim, 4, 10, num_scale=2, den_scale=2).alias("weighted_utilization"),
    )


def total_exposure(accounts: DataFrame) -> DataFrame:
    """Number of account rows and their total current balance, straight from the accounts table."""
    return accounts.agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("current_balance").cast(T.DecimalType(24, 2)).alias("total_exposure"),
    )


def risk_by_segment(
    accounts: DataFrame,
    applications: DataFrame,
    bands: DataFrame,
    applicants: DataFrame,
    lgd: str = DEFAULT_LGD,
    pd_by_tier: dict[str, str] | None = None,
) -> DataFrame:
    """Accounts, exposure and summed rounded expected loss per (risk tier, normalised state).

    The totals equal those over the expected-loss rows (one per account and
    banded application), computed from one row per (account, tier).
    """
    joined = accounts_by_tier(accounts.select("account_id", "applicant_id", "current_balance"), applications, bands)
    el = F.round(F.col("current_balance") * pd_for_tier(F.col("risk_tier"), pd_by_tier) * dec(lgd, 3, 2), 2)
    states = applicants.select("applicant_id", state_code(F.col("state")).alias("state"))
    joined = joined.withColumn("__el", el).join(states, "applicant_id", "left")
    return joined.groupBy("risk_tier", "state").agg(
        F.sum("n_applications").cast("long").alias("account_count"),
        _weighted_sum("current_balance").cast(T.DecimalType(24, 2)).alias("total_exposure"),
        _weighted_sum("__el").cast(T.DecimalType(32, 2)).alias("expected_loss"),
    )


def top_exposures(accounts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest balances (ties by account id) and their share of total exposure, half up to 4 places."""
    total = accounts.select(F.sum("current_balance")).scalar()
    top = (
        accounts.where(F.col("current_balance").isNotNull())
        .orderBy(F.col("current_balance").desc(), F.col("account_id").asc_nulls_last())
        .limit(k)
    )
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("current_balance").desc(), F.col("account_id").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank"),
        "account_id",
        "current_balance",
        "credit_limit",
        ratio_half_up(F.col("current_balance"), total, 4, 9, num_scale=2, den_scale=2, factor=100).alias("share_pct"),
    )


def multi_application_accounts(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Accounts whose applicant has two or more applications, with their score range."""
    per_applicant = applications.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.count(F.lit(1)).alias("application_count"),
        F.min("fico_score").alias("min_fico"),
        F.max("fico_score").alias("max_fico"),
    )
    return (
        accounts.select("account_id", "applicant_id")
        .join(per_applicant.where(F.col("application_count") >= 2), "applicant_id", "inner")
        .select("account_id", "applicant_id", "application_count", "min_fico", "max_fico")
    )


def utilization_mismatch(accounts: DataFrame) -> DataFrame:
    """Accounts whose stored utilization differs from balance / limit rounded half up to 4 places."""
    valid = accounts.where(
        F.col("current_balance").isNotNull()
        & (F.col("credit_limit") > 0)
        & F.col("utilization_ratio").isNotNull()
    )
    computed = ratio_half_up(F.col("current_balance"), F.col("credit_limit"), 4, 10, num_scale=2, den_scale=2)
    out = valid.select(
        "account_id", "utilization_ratio", computed.alias("computed_utilization"),
        (F.col("current_balance") > F.col("credit_limit")).alias("over_limit"),
    )
    return out.where(F.col("utilization_ratio") != F.col("computed_utilization")).select(
        "account_id",
        "utilization_ratio",
        "computed_utilization",
        (F.col("utilization_ratio") - F.col("computed_utilization")).cast(T.DecimalType(11, 4)).alias("difference"),
        "over_limit",
    )
