"""Applicant attribute cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.functions.text import EMPLOYMENT_TYPES, INCOME_BANDS, canonical_label, state_code


def standardize_applicants(applicants: DataFrame) -> DataFrame:
    """Canonical state codes, employment types and income bands; idempotent.

    State is trimmed and upper-cased (empty becomes null). Employment type and
    income band map to their canonical label ignoring case and surrounding
    spaces; anything else becomes ``Other``; null stays null.
    """
    return applicants.select(
        "applicant_id",
        state_code(F.col("state")).alias("state"),
        canonical_label(F.col("employment_type"), EMPLOYMENT_TYPES).alias("employment_type"),
        "tenure_years",
        canonical_label(F.col("income_band"), INCOME_BANDS).alias("income_band"),
    )
