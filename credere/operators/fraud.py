"""Rolling-window fraud anomaly detection on card transactions.

A transaction is flagged when its amount exceeds the mean of its account's
last 31 transactions (itself and up to 30 before it, by date then id) by more
than ``k`` sample standard deviations.

The test is evaluated exactly. With amounts ``x`` in cents and, over the
frame, ``n`` non-null amounts, ``S = sum(x)``, ``Q = sum(x^2)`` and
``V = n*Q - S^2``, the condition ``x > mean + k*sd`` is equivalent to
``n*x > S  and  (n*x - S)^2 * (n - 1) > k^2 * n * V``, all whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.numeric import pct_half_up, ratio_half_up
from credere.functions.text import category_key
from credere.functions.windows import DEFAULT_CHUNK_ROWS, DEFAULT_MAX_ROWS_PER_KEY, skewed_ordered_window
from credere.sources.schema import CARD_TRANSACTIONS

TRANSACTION_COLUMNS = [f.name for f in CARD_TRANSACTIONS.fields]
ID_BUCKET = 1 << 16
_WHOLE = T.DecimalType(38, 0)

# Total order of an account's transactions: date, id, then the remaining columns,
# so distinct rows that share an id still have one fixed order.
TRANSACTION_ORDER = [
    "transaction_date", "transaction_id", "ingested_at", "amount", "merchant_category", "fraud_flag",
]


def dedupe_transactions(transactions: DataFrame) -> DataFrame:
    """One row per distinct row; rows sharing an id but differing elsewhere are all kept."""
    return transactions.dropDuplicates()


def _order_columns(df: DataFrame) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in TRANSACTION_ORDER if c in df.columns]


def rolling_anomalies(
    transactions: DataFrame,
    preceding: int = 30,
    k: int = 3,
    already_distinct: bool = False,
    max_rows_per_account: int = DEFAULT_MAX_ROWS_PER_KEY,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """All distinct transaction rows with ``rolling_avg``, ``rolling_stddev`` and ``anomaly_flag`` added."""
    cents = (F.col("amount") * 100).cast(_WHOLE)

    def compute(df: DataFrame, part: list[Column], order: list[Column]) -> DataFrame:
        # Frame sums as differences of running sums: O(1) work per row instead of re-adding 31 rows.
        running = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        ordered = Window.partitionBy(*part).orderBy(*order)
        df = df.withColumn("__x", cents)
        df = df.withColumns({
            "__cn": F.count("__x").over(running).cast(_WHOLE),
            "__cs": F.coalesce(F.sum("__x").over(running), F.lit(0)).cast(_WHOLE),
            "__cq": F.coalesce(F.sum(F.col("__x") * F.col("__x")).over(running), F.lit(0)).cast(_WHOLE),
        })
        back = preceding + 1
        df = df.withColumns({
            "__n": (F.col("__cn") - F.lag("__cn", back, 0).over(ordered)).cast(_WHOLE),
            "__s": (F.col("__cs") - F.lag("__cs", back, 0).over(ordered)).cast(_WHOLE),
            "__q": (F.col("__cq") - F.lag("__cq", back, 0).over(ordered)).cast(_WHOLE),
        })
        n, s, q, x = F.col("__n"), F.col("__s"), F.col("__q"), F.col("__x")
        v = (n * q - s * s).cast(_WHOLE)
        gap = (n * x - s).cast(_WHOLE)
        flag = (n >= 2) & (gap > 0) & ((gap * gap * (n - 1)).cast(_WHOLE) > (v * n * (k * k)).cast(_WHOLE))
        sd = F.when(n >= 2, F.sqrt(v.cast("double") / (n * (n - 1)).cast("double")) / 100.0)
        return df.withColumns({
            "rolling_avg": ratio_half_up(s, n * 100, 6, 18),
            "rolling_stddev": sd,
            "anomaly_flag": F.when(flag, 1).otherwise(0),
        }).drop("__x", "__n", "__s", "__q", "__cn", "__cs", "__cq")

    prepare = (lambda d: d) if already_distinct else dedupe_transactions
    return skewed_ordered_window(
        transactions,
        key="account_id",
        order=_order_columns(transactions),
        buckets=[F.col("transaction_date"), F.floor(F.col("transaction_id") / ID_BUCKET)],
        halo=preceding,
        compute=compute,
        max_rows_per_key=max_rows_per_account,
        chunk_rows=chunk_rows,
        prepare=prepare,
    )


def fraud_anomalies(transactions: DataFrame, preceding: int = 30, k: int = 3, **kwargs) -> DataFrame:
    """``transaction_id, account_id, transaction_date, amount, rolling_avg, rolling_stddev, anomaly_flag``."""
    return rolling_anomalies(transactions, preceding, k, **kwargs).select(
        "transaction_id", "account_id", "transaction_date", "amount", "rolling_avg", "rolling_stddev", "anomaly_flag"
    )


def fraud_alert_volume(transactions: DataFrame, preceding: int = 30, k: int = 3) -> DataFrame:
    """Per transaction date: rows, anomaly alerts, alerted amount, confirmed alerts and alert rate."""
    scored = rolling_anomalies(transactions.select(*TRANSACTION_COLUMNS), preceding, k)
    alert = F.col("anomaly_flag") == 1
    agg = scored.groupBy(F.col("transaction_date").alias("period")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(alert).alias("alerts"),
        F.coalesce(F.sum(F.when(alert, F.col("amount"))), F.lit(0)).cast(T.DecimalType(24, 2)).alias("alert_amount"),
        F.count_if(alert & F.coalesce(F.col("fraud_flag"), F.lit(False))).alias("confirmed_alerts"),
    )
    return agg.withColumn("alert_rate_pct", pct_half_up(F.col("alerts"), F.col("transactions")))


def fraud_detector_evaluation(transactions: DataFrame, preceding: int = 30, k: int = 3) -> DataFrame:
    """Confusion counts, precision and recall of the anomaly flag against ``fraud_flag``."""
    scored = rolling_anomalies(transactions, preceding, k).where(F.col("fraud_flag").isNotNull())
    flag, label = F.col("anomaly_flag") == 1, F.col("fraud_flag")
    agg = scored.agg(
        F.count_if(flag & label).alias("true_positives"),
        F.count_if(flag & ~label).alias("false_positives"),
        F.count_if(~flag & label).alias("false_negatives"),
        F.count_if(~flag & ~label).alias("true_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return agg.select(
        "true_positives", "false_positives", "false_negatives", "true_negatives",
        F.when(tp + fp > 0, tp.cast("double") / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp.cast("double") / (tp + fn)).alias("recall"),
    )


def merchant_category_fraud_rate(transactions: DataFrame, preceding: int = 30, k: int = 3) -> DataFrame:
    """Per normalised merchant category: confirmed fraud, its rate, and how many anomaly alerts were confirmed.

    Transactions without a fraud label count towards their account's usual amounts but not in the report.
    """
    scored = rolling_anomalies(transactions, preceding, k).where(F.col("fraud_flag").isNotNull())
    alert = F.col("anomaly_flag") == 1
    counted = scored.groupBy(category_key(F.col("merchant_category")).alias("category")).agg(
        F.count(F.lit(1)).alias("labelled_transactions"), F.count_if("fraud_flag").alias("confirmed_fraud"),
        F.count_if(alert).alias("alerts"), F.count_if(alert & F.col("fraud_flag")).alias("confirmed_alerts"))
    return counted.select(
        "category", "labelled_transactions", "confirmed_fraud",
        pct_half_up(F.col("confirmed_fraud"), F.col("labelled_transactions"), 4, 7).alias("fraud_rate_pct"),
        "alerts", "confirmed_alerts", pct_half_up(F.col("confirmed_alerts"), F.col("alerts")).alias("alert_precision_pct"))
