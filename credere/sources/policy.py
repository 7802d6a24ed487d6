"""The standard credit policy: score bands, underwriting rules and default rates.

Policy is data. These are the defaults that a new portfolio is seeded with;
every operator takes the policy tables as DataFrames, so a stored policy with
other bands, rules or versions works the same way.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.sources.schema import DECISION_RULES, FICO_BANDS

# Standard score bands: (min_score, max_score, risk_tier), closed intervals.
STANDARD_BANDS = [
    (300, 579, "High Risk"),
    (580, 639, "Near Prime"),
    (640, 679, "Prime"),
    (680, 850, "Super Prime"),
]

# Standard underwriting rules, version 1: (min_fico, max_fico, max_dti %, decision_outcome).
# A rule matches when min_fico <= score <= max_fico and DTI <= max_dti.
STANDARD_RULES = [
    (300, 579, "100.00", "Declined"),
    (580, 640, "45.00", "Refer"),
    (641, 679, "50.00", "Approved"),
    (680, 850, "40.00", "Approved"),
]

# Probability of default by risk tier; any other tier has none.
DEFAULT_PD_BY_TIER = {
    "High Risk": "0.08",
    "Near Prime": "0.05",
    "Prime": "0.03",
    "Super Prime": "0.01",
}

# Loss given default applied to the exposure (the current balance).
DEFAULT_LGD = "0.45"


def next_id(existing: DataFrame, id_col: str):
    """Column: largest stored id (0 for an empty table), as a scalar subquery."""
    return F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0).cast("long"))


def standard_bands(spark: SparkSession, existing: DataFrame | None = None) -> DataFrame:
    """The four standard bands with ids following the largest stored ``fico_band_id``."""
    rows = [(i + 1, lo, hi, tier) for i, (lo, hi, tier) in enumerate(STANDARD_BANDS)]
    df = spark.createDataFrame(rows, FICO_BANDS)
    if existing is not None:
        df = df.withColumn("fico_band_id", F.col("fico_band_id") + next_id(existing, "fico_band_id"))
    return df


def standard_rules(spark: SparkSession, effective: dt.date, existing: DataFrame | None = None) -> DataFrame:
    """The four standard rules, version 1, effective on ``effective``, ids after the largest stored."""
    rows = [
        (i + 1, lo, hi, Decimal(cap), outcome, 1, effective)
        for i, (lo, hi, cap, outcome) in enumerate(STANDARD_RULES)
    ]
    df = spark.createDataFrame(rows, DECISION_RULES)
    if existing is not None:
        df = df.withColumn("rule_id", F.col("rule_id") + next_id(existing, "rule_id"))
    return df
