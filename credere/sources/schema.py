"""Declared schema of the seven portfolio tables.

Ids are 64-bit so that account and transaction ids never overflow; money is
``decimal(14,2)``, DTI and tenure ``decimal(5,2)`` (DTI is a percentage) and
utilization ``decimal(6,4)`` (a fraction).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
PERCENT = T.DecimalType(5, 2)
RATIO = T.DecimalType(6, 4)
RATE = T.DecimalType(3, 2)

FICO_BANDS = T.StructType([
    T.StructField("fico_band_id", T.LongType()),
    T.StructField("min_score", T.IntegerType()),
    T.StructField("max_score", T.IntegerType()),
    T.StructField("risk_tier", T.StringType()),
])

DECISION_RULES = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("min_fico", T.IntegerType()),
    T.StructField("max_fico", T.IntegerType()),
    T.StructField("max_dti", PERCENT),
    T.StructField("decision_outcome", T.StringType()),
    T.StructField("rule_version", T.IntegerType()),
    T.StructField("effective_date", T.DateType()),
])

APPLICANTS = T.StructType([
    T.StructField("applicant_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("tenure_years", PERCENT),
    T.StructField("income_band", T.StringType()),
])

APPLICATIONS = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("applicant_id", T.LongType()),
    T.StructField("application_date", T.DateType()),
    T.StructField("requested_amount", MONEY),
    T.StructField("fico_score", T.IntegerType()),
    T.StructField("income", MONEY),
    T.StructField("dti_ratio", PERCENT),
    T.StructField("decision_status", T.StringType()),
    T.StructField("decision_reason_code", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("applicant_id", T.LongType()),
    T.StructField("origination_date", T.DateType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("current_balance", MONEY),
    T.StructField("utilization_ratio", RATIO),
])

ACCOUNT_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("delinquency_status", T.StringType()),
    T.StructField("days_past_due", T.IntegerType()),
    T.StructField("balance", MONEY),
])

CARD_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("fraud_flag", T.BooleanType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "fico_bands": FICO_BANDS,
    "decision_rules": DECISION_RULES,
    "applicants": APPLICANTS,
    "applications": APPLICATIONS,
    "accounts": ACCOUNTS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "card_transactions": CARD_TRANSACTIONS,
}

TABLES = tuple(SCHEMAS)

# Primary key of each table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# The four foreign-key links of the model: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("applications", "applicant_id", "applicants", "applicant_id"),
    ("accounts", "applicant_id", "applicants", "applicant_id"),
    ("account_snapshots", "account_id", "accounts", "account_id"),
    ("card_transactions", "account_id", "accounts", "account_id"),
)

# Required (NOT NULL) non-key columns, thirteen in all.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "fico_bands": ("min_score", "max_score", "risk_tier"),
    "decision_rules": ("min_fico", "max_fico", "decision_outcome", "rule_version", "effective_date"),
    "applications": ("application_date", "fico_score"),
    "accounts": ("origination_date",),
    "account_snapshots": ("snapshot_date",),
    "card_transactions": ("transaction_date",),
}

# Declared maximum length of string columns; every other string column allows 50.
DEFAULT_STRING_LENGTH = 50
LONG_STRING_COLUMNS = {"decision_reason_code": 100, "merchant_category": 100}


def string_limit(column: str) -> int:
    return LONG_STRING_COLUMNS.get(column, DEFAULT_STRING_LENGTH)


def decimal_columns(table: str) -> list[tuple[str, T.DecimalType]]:
    return [(f.name, f.dataType) for f in SCHEMAS[table].fields if isinstance(f.dataType, T.DecimalType)]


def string_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)]
