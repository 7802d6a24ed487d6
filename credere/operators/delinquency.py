"""Delinquency lifecycle: restatements, roll rates, distributions and vintages.

Snapshots are monthly account states. The same (account, date) can be loaded
twice; the later load (higher ``snapshot_id``) restates the earlier one.
Reports that describe accounts use the resolved table; the roll and
distribution reports read the rows as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.numeric import pct_half_up, ratio_half_up
from credere.functions.windows import DEFAULT_CHUNK_ROWS, DEFAULT_MAX_ROWS_PER_KEY, skewed_ordered_window
from credere.sources.schema import ACCOUNT_SNAPSHOTS

SNAPSHOT_COLUMNS = [f.name for f in ACCOUNT_SNAPSHOTS.fields]
# Delinquency statuses from least to most severe.
STATUS_ORDER = ["Current", "30", "60", "90+"]
DELINQUENT = ["30", "60", "90+"]
ID_BUCKET = 1 << 16


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return (month_index(later) - month_index(earlier)).cast("int")


def resolve_snapshot_restatements(snapshots: DataFrame) -> DataFrame:
    """One row per (account_id, snapshot_date): the highest ``snapshot_id``, with ``restated_rows``.

    The kept row's values are taken whole. Runs as a partial aggregation, so a
    key with many restatements is combined before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])
    grouped = snapshots.groupBy("account_id", "snapshot_date").agg(
        F.max_by(row, F.col("snapshot_id")).alias("__row"),
        (F.count(F.lit(1)) - 1).cast("int").alias("restated_rows"),
    )
    return grouped.select(*[F.col("__row")[c].alias(c) for c in SNAPSHOT_COLUMNS], "restated_rows")


def delinquency_roll(
    snapshots: DataFrame,
    max_rows_per_account: int = DEFAULT_MAX_ROWS_PER_KEY,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Each snapshot row with the status of the account's previous row (by date, then snapshot_id)."""
    rows = snapshots.select("snapshot_id", "account_id", "snapshot_date", "delinquency_status")

    def compute(df: DataFrame, part: list[Column], order: list[Column]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(*order)
        return df.withColumn("prior_status", F.lag("delinquency_status").over(w))

    out = skewed_ordered_window(
        rows,
        key="account_id",
        order=[F.col("snapshot_date"), F.col("snapshot_id")],
        buckets=[F.col("snapshot_date"), F.floor(F.col("snapshot_id") / ID_BUCKET)],
        halo=1,
        compute=compute,
        max_rows_per_key=max_rows_per_account,
        chunk_rows=chunk_rows,
    )
    return out.select("snapshot_id", "account_id", "snapshot_date", "delinquency_status", "prior_status")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows at the greatest ``snapshot_date`` of the whole table (a scalar subquery filter)."""
    latest = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.where(F.col("snapshot_date") == latest)


def delinquency_distribution(snapshots: DataFrame) -> DataFrame:
    """Rows per stored status at the latest date, and their share of that date's rows."""
    counts = latest_snapshot(snapshots).groupBy("delinquency_status").agg(F.count(F.lit(1)).alias("account_count"))
    # One row per status reaches this window.
    total = F.sum("account_count").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("percentage_of_portfolio", pct_half_up(F.col("account_count"), total))


def roll_rate_matrix(snapshots: DataFrame, roll: DataFrame | None = None) -> DataFrame:
    """Transitions between consecutive statuses and each one's share of moves out of its prior status."""
    roll = roll if roll is not None else delinquency_roll(snapshots)
    pairs = roll.where(F.col("prior_status").isNotNull()).groupBy("prior_status", "delinquency_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    out_of = F.sum("transitions").over(Window.partitionBy("prior_status"))
    return pairs.withColumn("roll_rate_pct", pct_half_up(F.col("transitions"), out_of))


def delinquency_trend(snapshots: DataFrame) -> DataFrame:
    """Rows, balance and share per (snapshot_date, stored status)."""
    grouped = snapshots.groupBy("snapshot_date", "delinquency_status").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("balance").cast(T.DecimalType(24, 2)).alias("total_balance"),
    )
    per_date = F.sum("account_count").over(Window.partitionBy("snapshot_date"))
    return grouped.withColumn("percentage_of_portfolio", pct_half_up(F.col("account_count"), per_date))


def snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Months with no row strictly between an account's first and last reported month."""
    months = (
        snapshots.where(F.col("account_id").isNotNull())
        .select("account_id", F.trunc("snapshot_date", "month").alias("month"))
        .distinct()
    )
    nxt = F.lead("month").over(Window.partitionBy("account_id").orderBy("month"))
    spans = months.withColumn("next_month", nxt).where(
        F.col("next_month").isNotNull() & (F.add_months("month", 1) < F.col("next_month"))
    )
    return spans.select(
        "account_id",
        F.explode(
            F.sequence(F.add_months("month", 1), F.add_months("next_month", -1), F.expr("INTERVAL 1 MONTH"))
        ).alias("missing_month"),
    )


def stale_accounts(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accounts without a row at the table-wide latest date, with their last date and months behind."""
    latest = snapshots.select(F.max("snapshot_date")).scalar()
    last = snapshots.groupBy("account_id").agg(F.max("snapshot_date").alias("last_snapshot_date"))
    joined = (
        accounts.where(F.col("account_id").isNotNull())
        .select("account_id", "origination_date")
        .join(last, "account_id", "left")
    )
    stale = joined.where(F.col("last_snapshot_date").isNull() | (F.col("last_snapshot_date") < latest))
    return stale.select(
        "account_id", "origination_date", "last_snapshot_date",
        months_between_months(F.lit(latest), F.col("last_snapshot_date")).alias("months_behind"),
    )


def vintage_delinquency(accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of reporting accounts 30+ days delinquent by origination month and months on book."""
    resolved = resolve_snapshot_restatements(snapshots).select("account_id", "snapshot_date", "delinquency_status")
    joined = resolved.join(accounts.select("account_id", "origination_date"), "account_id", "inner")
    vintage = F.trunc("origination_date", "month")
    per_account = joined.groupBy(
        vintage.alias("vintage"),
        months_between_months(F.col("snapshot_date"), F.col("origination_date")).alias("months_on_book"),
        "account_id",
    ).agg(F.max(F.col("delinquency_status").isin(DELINQUENT)).alias("__late"))
    agg = per_account.groupBy("vintage", "months_on_book").agg(
        F.count(F.lit(1)).alias("accounts_reporting"),
        F.count_if(F.col("__late")).alias("accounts_30_plus"),
    )
    return agg.withColumn("rate_pct", pct_half_up(F.col("accounts_30_plus"), F.col("accounts_reporting")))


def status_rank(status: Column) -> Column:
    """0 for Current up to 3 for 90+; null for any other status."""
    expr = None
    for i, s in enumerate(STATUS_ORDER):
        expr = F.when(status == s, F.lit(i)) if expr is None else expr.when(status == s, F.lit(i))
    return expr


def account_delinquency_summary(snapshots: DataFrame) -> DataFrame:
    """Per account: months reported, worst and latest status, months delinquent, worst days past due."""
    resolved = resolve_snapshot_restatements(snapshots).where(F.col("account_id").isNotNull())
    labels = F.array(*[F.lit(s) for s in STATUS_ORDER])
    agg = resolved.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("months_reported"),
        F.max(status_rank(F.col("delinquency_status"))).alias("__worst"),
        F.count_if(F.col("delinquency_status").isin(DELINQUENT)).alias("months_delinquent"),
        F.max("snapshot_date").alias("latest_date"),
        F.max_by(F.struct("delinquency_status"), F.col("snapshot_date")).alias("__latest"),
        F.max("days_past_due").alias("max_days_past_due"),
    )
    return agg.select(
        "account_id",
        "months_reported",
        F.element_at(labels, (F.col("__worst") + 1).cast("int")).alias("worst_status"),
        "months_delinquent",
        "latest_date",
        F.col("__latest.delinquency_status").alias("latest_status"),
        "max_days_past_due",
    )


def delinquency_episodes(snapshots: DataFrame) -> DataFrame:
    """Every spell of delinquency of each account: its dates, length, worst status, and when it was cured.

    Only a Current row ends a spell; missing months and rows without a standard
    status don't. The rows of a spell and the Current row that ends it have the
    same number of Current rows before them. An account has one row a date here,
    so none is too large for a task.
    """
    resolved = resolve_snapshot_restatements(snapshots).withColumn("rank", status_rank(F.col("delinquency_status")))
    rows = resolved.where(F.col("account_id").isNotNull() & F.col("rank").isNotNull()).select("account_id", "snapshot_date", "rank")
    before = Window.partitionBy("account_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    cured = F.coalesce(F.sum((F.col("rank") == 0).cast("int")).over(before), F.lit(0))
    late = F.when(F.col("rank") > 0, F.col("snapshot_date"))
    labels = F.array(*map(F.lit, STATUS_ORDER))
    return rows.withColumn("cured_before", cured).groupBy("account_id", "cured_before").agg(
        F.min(late).alias("start_date"), F.max(late).alias("last_date"), F.count(late).alias("months_reported"),
        F.get(labels, F.max("rank")).alias("worst_status"), F.max(F.when(F.col("rank") == 0, F.col("snapshot_date"))).alias("cured_date"),
    ).where(F.col("months_reported") > 0).drop("cured_before")


def early_delinquency_alert(accounts: DataFrame, snapshots: DataFrame, months: int = 6) -> DataFrame:
    """Accounts that moved from Current to 30 days past due within ``months`` of opening, at their first such move.

    The move must be between an account's consecutive snapshots, however far
    apart; a first snapshot that is already late is none. An account has one row
    a date here, so none is too large for a task.
    """
    resolved = resolve_snapshot_restatements(snapshots.where(F.col("account_id").isNotNull()))
    prior = F.lag("delinquency_status").over(Window.partitionBy("account_id").orderBy("snapshot_date"))
    moves = resolved.withColumn("prior", prior).where((F.col("prior") == "Current") & (F.col("delinquency_status") == "30"))
    on_book = months_between_months(F.col("snapshot_date"), F.col("origination_date"))
    early = moves.join(accounts.select("account_id", "origination_date"), "account_id").withColumn("months_on_book", on_book).where(
        F.col("months_on_book").between(0, months))
    move = F.struct(F.col("snapshot_date").alias("alert_date"), "months_on_book", "days_past_due", "balance")
    return early.groupBy("account_id", "origination_date").agg(F.min_by(move, "snapshot_date").alias("move")).select(
        "account_id", "origination_date", "move.*")


def roll_rate_projection(snapshots: DataFrame, horizon: int = 6) -> DataFrame:
    """Project the status mix ``horizon`` months ahead by repeatedly applying the observed roll rates.

    Only the four standard statuses take part. A state with no observed
    moves out of it keeps its share. Without any account in a standard status
    all shares are 0. The observed counts, at most sixteen moves and four
    starting states, are taken once; the months follow from them.
    """
    states = STATUS_ORDER
    roll = delinquency_roll(snapshots).where(F.col("prior_status").isin(states) & F.col("delinquency_status").isin(states))
    moves = {(r[0], r[1]): r[2] for r in roll.groupBy("prior_status", "delinquency_status").count().collect()}
    latest = latest_snapshot(snapshots).where(F.col("delinquency_status").isin(states))
    start = {r[0]: r[1] for r in latest.groupBy("delinquency_status").count().collect()}

    leaving = {s: sum(moves.get((s, t), 0) for t in states) for s in states}
    rate = {(s, t): moves.get((s, t), 0) / leaving[s] if leaving[s] else float(s == t) for s in states for t in states}
    total = sum(start.values())
    shares = {s: start.get(s, 0) / total if total else 0.0 for s in states}
    rows = []
    for month in range(1, horizon + 1):
        shares = {t: sum(shares[s] * rate[s, t] for s in states) for t in states}
        rows += [(month, s, shares[s]) for s in states]
    return snapshots.sparkSession.createDataFrame(rows, "month_ahead int, delinquency_status string, share double")


def balance_utilization_trend(snapshots: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per snapshot date: rows, balance, limit, utilization and over-limit rows of resolved snapshots."""
    resolved = resolve_snapshot_restatements(snapshots).select("account_id", "snapshot_date", "balance")
    joined = resolved.join(accounts.select("account_id", "credit_limit"), "account_id", "inner")
    both = F.col("balance").isNotNull() & F.col("credit_limit").isNotNull()
    agg = joined.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance").cast(T.DecimalType(24, 2)).alias("total_balance"),
        F.sum(F.when(both, F.col("credit_limit"))).cast(T.DecimalType(24, 2)).alias("total_limit"),
        F.sum(F.when(both, F.col("balance"))).alias("__both_balance"),
        F.count_if(F.col("balance") > F.col("credit_limit")).alias("over_limit_accounts"),
    )
    return agg.select(
        "snapshot_date", "accounts", "total_balance", "total_limit",
        ratio_half_up(F.col("__both_balance"), F.col("total_limit"), 4, 10, num_scale=2, den_scale=2).alias(
            "utilization"
        ),
        "over_limit_accounts",
    )
