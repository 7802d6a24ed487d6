"""Learned scores: transaction fraud and account default, cross-fitted.

Both models are logistic regressions on a handful of features built with
DataFrame operations. Rows are split into ``folds`` groups by a hash of their
key; each group is scored by a model fitted on the other groups only, so no
row's score comes from a model that saw its label. The models of all groups are
fitted together, in a few passes over the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.text import EMPLOYMENT_TYPES, canonical_label
from credere.operators.fraud import rolling_anomalies
from credere.sources.tables import checkpoint_dir

DEFAULT_FOLDS = 5


#: Steps of a fit at most. It takes about eight.
MAX_STEPS = 30


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once as columns to the shared checkpoint folder, as fits read a few of them many times."""
    path = f"{checkpoint_dir(df.sparkSession)}/features-{uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fold(key: Column, folds: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folds)).cast("int")


@dataclass
class Fit:
    """A logistic regression on standardised features; missing values take the median."""

    median: np.ndarray
    mean: np.ndarray
    scale: np.ndarray  # one over the standard deviation, 0 for a constant feature
    weights: np.ndarray  # the intercept comes last

    def from_common(self, centre: np.ndarray, rate: np.ndarray) -> np.ndarray:
        """Turns what all models share (features by ``centre`` and ``rate`` or 0, whether each is missing, and 1) into inputs."""
        size = len(centre)
        turn = np.zeros((2 * size + 1, size + 1))
        turn[:size, :size] = np.diag(self.scale / rate)
        turn[size:-1, :size] = np.diag((self.median - centre) * self.scale)
        turn[-1] = np.append((centre - self.mean) * self.scale, 1)
        return turn

    def probability(self, features: list[str]) -> Column:
        margin = F.lit(float(self.weights[-1]))
        for name, median, mean, scale, weight in zip(features, self.median, self.mean, self.scale, self.weights):
            margin += (F.coalesce(F.col(name), F.lit(float(median))) - float(mean)) * float(scale * weight)
        return 1 / (1 + F.exp(-margin))


def _unfitted(labelled: DataFrame, features: list[str], folds: int) -> list[Fit]:
    """For each fold the medians, means and deviations of the other folds, and the odds of the label as a first model."""
    seen = np.zeros((folds, 2 + 3 * len(features)))
    for row in labelled.groupBy("__fold").agg(F.count("*"), F.sum("__label"), *[f(c) for f in (F.count, F.avg, F.var_pop) for c in features]).collect():
        seen[row[0]] = [x or 0.0 for x in row[1:]]
    partly = [c for c, known in zip(features, seen[:, 2:].sum(axis=0)) if known < seen[:, 0].sum()]
    medians = labelled.agg(F.count("*"), *[
        F.percentile_approx(F.when(F.col("__fold") != k, F.col(c)), 0.5, 1000).alias(f"{k} {c}") for k in range(folds) for c in partly]).first().asDict()

    fits = []
    for k in range(folds):
        others = np.delete(seen, k, axis=0)
        n, positive = others[:, :2].sum(axis=0)
        count, means, variances = np.split(others[:, 2:], 3, axis=1)
        known = np.maximum(count.sum(axis=0), 1)
        mean = (count * means).sum(axis=0) / known
        variance = (count * (variances + (means - mean) ** 2)).sum(axis=0) / known
        median = np.array([medians.get(f"{k} {c}") or 0.0 for c in features])
        share = count.sum(axis=0) / max(n, 1)
        whole = share * mean + (1 - share) * median
        spread = share * (variance + (mean - whole) ** 2) + (1 - share) * (median - whole) ** 2
        deviation = np.sqrt(spread * n / max(n - 1, 1))
        with np.errstate(divide="ignore"):
            odds = np.log(positive) - np.log(n - positive) if n else 0.0
            scale = np.where(deviation > 0, 1 / deviation, 0.0)
        fits.append(Fit(median, whole, scale, np.append(np.zeros(len(features)), odds)))
    return fits


def _slopes(labelled: DataFrame, features: list[str], fits: dict[int, Fit]) -> dict[int, tuple[float, float, np.ndarray, np.ndarray]]:
    """For each fold's model its training rows and, summed over these, loss, gradient and curvature, in one pass for all folds."""
    common = next(iter(fits.values()))
    centre, rate = common.mean, np.where(common.scale > 0, common.scale, 1.0)
    turns = [fit.from_common(centre, rate) for fit in fits.values()]
    weights = np.column_stack([turn @ fit.weights for turn, fit in zip(turns, fits.values())])
    left_out, size = np.array(list(fits)), 2 * len(features) + 1
    one, other = np.triu_indices(size)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2 + size + len(one), len(left_out)))
        for batch in batches:
            values, label = batch[features].to_numpy(float), batch[["__label"]].to_numpy(float)
            missing = np.isnan(values)
            x = np.column_stack([np.where(missing, 0.0, (values - centre) * rate), missing, np.ones(len(values))])
            used = batch[["__fold"]].to_numpy() != left_out
            margin = x @ weights
            p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
            loss = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin))) - label * margin
            total += np.vstack([
                used.sum(axis=0), (loss * used).sum(axis=0), x.T @ ((p - label) * used), (x[:, one] * x[:, other]).T @ (p * (1 - p) * used)])
        yield pd.DataFrame({"sums": [total.ravel()]})

    # A few thousand numbers from each task at most.
    rows = labelled.select("__fold", "__label", *features).mapInPandas(sums, "sums array<double>").collect()
    total = sum((np.array(row["sums"]) for row in rows), np.zeros((2 + size + len(one)) * len(left_out))).reshape(-1, len(left_out))
    found = {}
    for k, turn, column in zip(fits, turns, total.T):
        curvature = np.zeros((size, size))
        curvature[one, other] = curvature[other, one] = column[2 + size :]
        found[k] = column[0], column[1], turn.T @ column[2 : 2 + size], turn.T @ curvature @ turn
    return found


def _fitted(labelled: DataFrame, features: list[str], folds: int, reg: float) -> list[Fit]:
    """Fit all folds' models together by Newton's method. Each step is one pass, and nothing is held in memory between steps."""
    fits = _unfitted(labelled, features, folds)
    penalty = np.append(np.full(len(features), reg), 0.0)
    # With labels of one kind only, the first model is the last: certain of that kind.
    best = {k: (np.inf, fit.weights, np.zeros(len(penalty))) for k, fit in enumerate(fits) if np.isfinite(fit.weights[-1])}
    for _ in range(MAX_STEPS):
        if not best:
            break
        for k, (n, loss, gradient, curvature) in _slopes(labelled, features, {k: fits[k] for k in best}).items():
            at = fits[k].weights
            value = loss / max(n, 1) + (penalty * at**2).sum() / 2
            before, start, step = best[k]
            if value > before + 1e-12:  # too far: half the step
                step = step / 2
            else:
                step = -np.linalg.lstsq(curvature / max(n, 1) + np.diag(penalty), gradient / max(n, 1) + penalty * at, rcond=None)[0]
                before, start = value, at
            best[k] = before, start, step
            fits[k].weights = start + step
            # The error left is about the square of the step.
            if np.abs(step).max() < 1e-4:
                del best[k]
    return fits


def cross_fitted_probability(
    df: DataFrame, features: list[str], label: str, key: str, folds: int = DEFAULT_FOLDS, reg: float = 0.01
) -> DataFrame:
    """Add ``probability``: P(label) from a model fitted on the other folds (rows with null label never train)."""
    numbers = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in features}
    df = _stored(df.withColumns({"__fold": _fold(F.col(key), folds), "__label": F.col(label).cast("double"), **numbers}))
    fits = _fitted(df.where(F.col("__label").isNotNull()), features, folds, reg)
    probability = F.coalesce(*[F.when(F.col("__fold") == k, fit.probability(features)) for k, fit in enumerate(fits)])
    scored = df.withColumn("probability", probability)
    return scored.drop(*[c for c in scored.columns if c.startswith("__")])


def fraud_features(transactions: DataFrame) -> DataFrame:
    """Distinct transactions with amount features relative to the account's own history.

    ``ratio_to_median`` compares the amount with the account's median amount
    (an approximate percentile, combined map-side per account);
    ``rolling_z`` is its distance from the mean of the account's last 31
    transactions in standard deviations. No feature reads ``fraud_flag``.
    """
    # Read twice below; the windows run once.
    scored = _stored(rolling_anomalies(transactions))
    medians = scored.groupBy("account_id").agg(F.percentile_approx("amount", 0.5, 1000).alias("__median"))
    joined = scored.join(medians, scored["account_id"].eqNullSafe(medians["account_id"]), "left").drop(
        medians["account_id"]
    )
    amount = F.col("amount").cast("double")
    median = F.col("__median").cast("double")
    avg = F.col("rolling_avg").cast("double")
    return joined.withColumns({
        "f_log_amount": F.log1p(F.abs(amount)),
        "f_ratio_to_median": F.when(median > 0, amount / median),
        "f_rolling_z": F.when(F.col("rolling_stddev") > 0, (amount - avg) / F.col("rolling_stddev")),
        "f_refund": (amount < 0).cast("double"),
    })


FRAUD_FEATURES = ["f_log_amount", "f_ratio_to_median", "f_rolling_z", "f_refund"]


def fraud_risk_model(transactions: DataFrame, folds: int = DEFAULT_FOLDS) -> DataFrame:
    """``transaction_id, account_id, fraud_score`` for every distinct transaction row."""
    feats = fraud_features(transactions)
    key = F.concat_ws("|", *[F.col(c).cast("string") for c in ["transaction_id", "account_id", "amount", "ingested_at"]])
    feats = feats.select("transaction_id", "account_id", *FRAUD_FEATURES, key.alias("__key"), F.col("fraud_flag").cast("int").alias("__y"))
    scored = cross_fitted_probability(feats, FRAUD_FEATURES, "__y", "__key", folds)
    return scored.select("transaction_id", "account_id", F.col("probability").alias("fraud_score"))


DEFAULT_FEATURES = [
    "f_fico_min", "f_fico_mean", "f_dti_max", "f_log_income", "f_applications", "f_log_limit",
    *[f"f_emp_{i}" for i in range(len(EMPLOYMENT_TYPES))],
]


def default_features(
    accounts: DataFrame, applications: DataFrame, applicants: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """One row per non-null account id: application and applicant features, and the 90+ label."""
    apps = applications.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.min("fico_score").cast("double").alias("f_fico_min"),
        F.avg("fico_score").alias("f_fico_mean"),
        F.max("dti_ratio").cast("double").alias("f_dti_max"),
        F.log1p(F.avg("income").cast("double")).alias("f_log_income"),
        F.count(F.lit(1)).cast("double").alias("f_applications"),
    )
    emp = canonical_label(F.col("employment_type"), EMPLOYMENT_TYPES)
    people = applicants.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.first(emp, ignorenulls=True).alias("__emp")
    )
    label = snapshots.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max((F.col("delinquency_status") == "90+").cast("int")).alias("__bad")
    )
    acc = accounts.where(F.col("account_id").isNotNull()).select("account_id", "applicant_id", "credit_limit")
    joined = acc.join(apps, "applicant_id", "left").join(people, "applicant_id", "left").join(label, "account_id", "left")
    return joined.withColumns({
        "f_log_limit": F.log1p(F.col("credit_limit").cast("double")),
        **{f"f_emp_{i}": (F.col("__emp") == t).cast("double") for i, t in enumerate(EMPLOYMENT_TYPES)},
        "has_snapshot": F.col("__bad").isNotNull(),
        "label_90_plus": F.coalesce(F.col("__bad"), F.lit(0)),
    })


def default_probability_model(
    accounts: DataFrame, applications: DataFrame, applicants: DataFrame, snapshots: DataFrame, folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """``account_id, pd_estimate``: cross-fitted probability of ever reaching 90+ days past due.

    Accounts without snapshots have no label; they are scored but never train.
    """
    feats = default_features(accounts, applications, applicants, snapshots)
    feats = feats.withColumn("__y", F.when(F.col("has_snapshot"), F.col("label_90_plus")))
    feats = feats.select("account_id", "__y", *[F.col(c).cast("double").alias(c) for c in DEFAULT_FEATURES])
    # Columns with no value anywhere would stop the imputer; fall back to zero for them.
    feats = feats.fillna(0.0, subset=[c for c in DEFAULT_FEATURES if c.startswith("f_emp_")])
    scored = cross_fitted_probability(feats, DEFAULT_FEATURES, "__y", "account_id", folds)
    return scored.select("account_id", F.col("probability").alias("pd_estimate"))
