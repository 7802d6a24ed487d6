"""Label normalisation for free-form attribute columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical employment types and income bands, as written in reports.
EMPLOYMENT_TYPES = ["Salaried", "Self-Employed", "Contract", "Unemployed", "Retired", "Part-Time"]
INCOME_BANDS = ["Low", "Moderate", "High", "Very High"]
OTHER_LABEL = "Other"


def trimmed(col: Column) -> Column:
    """Strip surrounding white space (spaces, tabs and line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def category_key(col: Column) -> Column:
    """Merchant category compared without case or surrounding spaces."""
    return F.lower(trimmed(col))


def state_code(col: Column) -> Column:
    """Trimmed, upper-cased state; empty becomes null."""
    value = F.upper(trimmed(col))
    return F.when(value != "", value)


def canonical_label(col: Column, labels: list[str], other: str = OTHER_LABEL) -> Column:
    """Map a value to the label it equals ignoring case and surrounding spaces; else ``other``.

    Null stays null.
    """
    key = F.lower(trimmed(col))
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for label in labels:
        expr = expr.when(key == label.lower(), F.lit(label))
    return expr.otherwise(F.lit(other))
