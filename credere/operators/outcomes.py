"""What became of applications: the account opened from each, whether it defaulted, and what policy can learn from that.

An applicant's applications, accounts and activity are put in one sequence by
date, and running values over it tell what was known when. No application is
paired with an account or a transaction.
"""

from __future__ import annotations

from bisect import bisect_left
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credere.functions.numeric import pct_half_up
from credere.functions.windows import spread
from credere.operators.borrowers import defaulted_within, tier_at_opening
from credere.operators.delinquency import STATUS_ORDER, months_between_months, resolve_snapshot_restatements, status_rank
from credere.operators.fraud import dedupe_transactions
from credere.operators.transactions import SUM

#: Decisions after which an account can be opened.
OPENING_DECISIONS = ["Approved", "Refer"]
LOWEST_SCORE, HIGHEST_SCORE = 300, 850
SCORE_STEP, DTI_STEP, HIGHEST_DTI = 10, 5, 100
#: Risk tiers from the lowest scores up.
TIERS = ["High Risk", "Near Prime", "Prime", "Super Prime"]


# ---------------------------------------------------------------- accounts and their applications

def link_accounts_to_applications(accounts: DataFrame, applications: DataFrame) -> DataFrame:
    """Each account with the application it was opened from, or nulls.

    Accounts take turns by date, then id, and each takes the newest approved or
    referred application still free. So applications form a stack: one is put on
    top on its date, and an account takes the top one. An account's application is
    then the last one put at the height at which the account finds the stack. No
    account is paired with an application that it doesn't take.
    """
    application = F.struct("application_id", "application_date", "fico_score").alias("application")
    offered = applications.where(F.col("applicant_id").isNotNull() & F.col("decision_status").isin(OPENING_DECISIONS)).select(
        "applicant_id", F.col("application_date").alias("date"), F.lit(1).alias("step"), F.col("application_id").alias("id"), application)
    opened = accounts.select("applicant_id", F.col("origination_date").alias("date"), F.lit(-1).alias("step"), F.col("account_id").alias("id"))
    known = F.col("applicant_id").isNotNull()
    events = offered.unionByName(opened.where(known), allowMissingColumns=True)

    # On the same day applications come before accounts.
    order = [F.col("date"), F.col("step").desc(), F.col("id")]
    so_far = Window.partitionBy("applicant_id").orderBy(*order)
    total = events.withColumn("total", F.sum("step").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    # An account that finds the stack empty leaves it so, which moves the sum's height 0 down by one.
    bottom = F.least(F.lit(0), F.min("total").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    placed = total.withColumn("height", F.col("total") - bottom + F.when(F.col("step") == -1, 1).otherwise(0))
    below = F.lag("application").over(Window.partitionBy("applicant_id", "height").orderBy(*order))
    linked = placed.withColumn("taken", F.when(F.col("height") > 0, below)).where(F.col("step") == -1)
    nobody = opened.where(~known).select("id", "date", F.lit(None).cast(events.schema["application"].dataType).alias("taken"))
    return linked.select("id", "date", "taken").unionByName(nobody).select(
        F.col("id").alias("account_id"), "taken.*", F.date_diff("date", "taken.application_date").alias("days_to_open"))


def application_defaults(
    applications: DataFrame, accounts: DataFrame, snapshots: DataFrame, months: int = 12, links: DataFrame | None = None,
) -> DataFrame:
    """Every application with the ``account_id`` opened from it and whether that account ``defaulted``.

    An account defaults if it is 90 or more days past due within ``months`` of its
    first snapshot. ``defaulted`` is null without account or snapshot, and for
    accounts that start so.
    """
    links = links if links is not None else link_accounts_to_applications(accounts, applications)
    opened = links.where(F.col("application_id").isNotNull()).select("application_id", "account_id")
    outcome = opened.join(defaulted_within(snapshots, months), "account_id", "left")
    return applications.join(outcome, "application_id", "left")


# ---------------------------------------------------------------- what was known on the day

def _day(date: Column | str) -> Column:
    return F.unix_date(date).cast("long")


def underwriting_outcomes(
    applications: DataFrame, accounts: DataFrame, snapshots: DataFrame, transactions: DataFrame, spend_days: int = 90, months: int = 12,
) -> DataFrame:
    """Each application with what was known of its applicant before its date, and what became of it.

    Everything known turns into events of the applicant, each dated by the day
    from whose end on it counts. Spending enters as an amount when it is known and
    leaves as a negative amount after ``spend_days``. So one running window gives
    all values, and later rows can't leak into them.
    """
    held = accounts.where(F.col("applicant_id").isNotNull()).select("applicant_id", "account_id", _day("origination_date").alias("opened_on"))
    opened = held.select("applicant_id", F.col("opened_on").alias("day"), F.lit(1).alias("account"))

    status = resolve_snapshot_restatements(snapshots).select(
        "account_id", _day("snapshot_date").alias("day"), status_rank(F.col("delinquency_status")).alias("status"))
    reported = status.where(F.col("status") > 0).join(held, "account_id").select(
        "applicant_id", F.greatest("day", "opened_on").alias("day"), "status")
    # A standard status of any kind makes the worst one known; the first Current row of an account is enough.
    current = status.where(F.col("status") == 0).groupBy("account_id").agg(F.min("day").alias("day")).join(held, "account_id").select(
        "applicant_id", F.greatest("day", "opened_on").alias("day"), F.lit(0).alias("status"))

    arrived = F.floor(F.unix_seconds("ingested_at") / 86400)
    known_on = F.greatest(_day("transaction_date"), arrived).alias("day")
    # Equal rows and a day's spending are together after one shuffle, which a busy account doesn't unbalance.
    rows = transactions.count()
    spent = dedupe_transactions(spread(transactions, rows, "account_id", "transaction_date")).where(F.col("amount") > 0).groupBy(
        "account_id", "transaction_date", known_on).agg(F.sum("amount").cast(SUM).alias("spend")).select(
        "account_id", "day", "spend", (_day("transaction_date") + spend_days).alias("last"))
    spent = spread(spent, rows, "account_id").join(held, "account_id").withColumn("day", F.greatest("day", "opened_on")).where(F.col("day") < F.col("last"))
    spent = spent.select("applicant_id", F.explode(F.array(
        F.struct("day", "spend"), F.struct(F.col("last").alias("day"), (-F.col("spend")).cast(SUM).alias("spend")))).alias("change"))
    spent = spread(spent.select("applicant_id", "change.*"), 2 * rows, "applicant_id", "day").groupBy("applicant_id", "day").agg(F.sum("spend").cast(SUM).alias("spend"))

    own = ["application_id", "applicant_id", "application_date", "requested_amount", "fico_score", "income", "dti_ratio"]
    applied = applications.select(*own, _day("application_date").alias("day"), F.lit(1).alias("application"))
    known = F.col("applicant_id").isNotNull()
    events = applied.where(known)
    for other in (opened, reported, current, spent):
        events = events.unionByName(other, allowMissingColumns=True)
    earlier = Window.partitionBy("applicant_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    history = spread(events, 2 * rows, "applicant_id").select(
        *own, "application", F.count("application").over(earlier).alias("earlier_applications"),
        F.count("account").over(earlier).alias("earlier_accounts"), F.max("status").over(earlier).alias("status"),
        F.sum("spend").over(earlier).alias("spend")).where(F.col("application") == 1)
    unknown = applied.where(~known).select(*own, F.lit(0).alias("earlier_applications"), F.lit(0).alias("earlier_accounts"))
    described = history.unionByName(unknown, allowMissingColumns=True)

    became = application_defaults(applications, accounts, snapshots, months).select("application_id", "account_id", "defaulted")
    labels = F.array(*map(F.lit, STATUS_ORDER))
    return described.join(became, "application_id").select(
        *own, "earlier_applications", "earlier_accounts", F.get(labels, F.col("status")).alias("worst_status"),
        F.coalesce("spend", F.lit(0)).cast(SUM).alias("recent_spend"), "account_id", "defaulted")


# ---------------------------------------------------------------- setting the next policy

def policy_cutoff_tradeoff(applications: DataFrame, accounts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Approvals and defaults under every choice of lowest score and debt-to-income cap.

    Applications are counted once, in the strictest cell that they pass. Running
    sums over the cells then give every looser choice.
    """
    score, dti = F.col("fico_score"), F.col("dti_ratio")
    strictest_score = F.floor((score - LOWEST_SCORE) / SCORE_STEP) * SCORE_STEP + LOWEST_SCORE
    strictest_dti = F.greatest(F.ceil(dti / DTI_STEP) * DTI_STEP, F.lit(DTI_STEP))
    passes = score.between(LOWEST_SCORE, HIGHEST_SCORE) & (dti <= HIGHEST_DTI)
    cells = application_defaults(applications, accounts, snapshots).groupBy(
        F.when(passes, strictest_score).cast("int").alias("min_fico"), F.when(passes, strictest_dti).cast("int").alias("max_dti"),
    ).agg(
        F.count(F.lit(1)).alias("passing"), F.sum("requested_amount").cast(SUM).alias("requested_total"),
        F.count("defaulted").alias("observed"), F.count_if("defaulted").alias("defaults"))
    grid = applications.sparkSession.range(LOWEST_SCORE, HIGHEST_SCORE + 1, SCORE_STEP).select(
        F.col("id").cast("int").alias("min_fico"), F.explode(F.sequence(F.lit(DTI_STEP), F.lit(HIGHEST_DTI), F.lit(DTI_STEP))).alias("max_dti"))
    # The full join keeps the applications that pass nowhere, for the total. Some 1,100 rows reach the windows.
    filled = grid.join(cells, ["min_fico", "max_dti"], "full").withColumn("applications", F.sum("passing").over(Window.partitionBy(F.lit(1))))
    filled = filled.where(F.col("min_fico").isNotNull())
    sums = ["passing", "requested_total", "observed", "defaults"]
    for line, along in (("min_fico", F.col("max_dti")), ("max_dti", F.col("min_fico").desc())):
        running = Window.partitionBy(line).orderBy(along).rowsBetween(Window.unboundedPreceding, 0)
        filled = filled.withColumns({c: F.coalesce(F.sum(c).over(running), F.lit(0)) for c in sums})
    return filled.select(
        "min_fico", F.col("max_dti").cast("decimal(5,2)").alias("max_dti"), "passing",
        pct_half_up(F.col("passing"), F.col("applications")).alias("passing_pct"), F.col("requested_total").cast(SUM).alias("requested_total"),
        "observed", "defaults", pct_half_up(F.col("defaults"), F.col("observed")).alias("default_rate_pct"))


def best_cuts(rows: list[int], defaults: list[int], min_share: str) -> tuple[int, int, int] | None:
    """Where to cut a list of scores into four tiers; None if no cut qualifies.

    ``rows`` and ``defaults`` count the accounts at each score, lowest first. A
    cut is the number of scores below it. Each tier holds at least ``min_share``
    of the rows, and default rates don't rise. The cuts leave the least variance
    within tiers; of equal ones the lowest win. All arithmetic is exact.
    """
    n, d = ([0, *accumulate(x)] for x in (rows, defaults))
    last, least = len(rows), Fraction(min_share) * n[-1]
    scale = (n[-1] + 1) ** 2  # rates that differ also differ as whole numbers of this fineness

    def rate(a: int, b: int) -> int:
        return (d[b] - d[a]) * scale // (n[b] - n[a])

    def gain(a: int, b: int) -> Fraction:
        return Fraction((d[b] - d[a]) ** 2, n[b] - n[a])

    def wide(a: int, b: int) -> bool:
        return n[b] - n[a] >= least

    best = None
    for second in range(2, last - 1):
        lower = [(rate(i, second), i) for i in range(1, second) if wide(0, i) and wide(i, second) and rate(0, i) >= rate(i, second)]
        upper = [(rate(second, k), k) for k in range(second + 1, last)
                 if wide(second, k) and wide(k, last) and rate(second, k) >= rate(k, last)]
        if not lower or not upper:
            continue
        lower.sort(key=lambda x: -x[0])
        # The best first cut among those whose second tier has at least a given rate.
        leading = list(accumulate(((gain(0, i) + gain(i, second), -i) for _, i in lower), max))
        rates = [-r for r, _ in lower]
        for r, k in upper:
            fitting = bisect_left(rates, -r + 1)
            if fitting:
                value, first = leading[fitting - 1]
                found = (value + gain(second, k) + gain(k, last), first, -second, -k)
                best = found if best is None else max(best, found)
    return best and (-best[1], -best[2], -best[3])


def recalibrate_score_bands(applications: DataFrame, accounts: DataFrame, snapshots: DataFrame, min_share: str = "0.05") -> DataFrame:
    """Four score bands drawn anew so that each holds accounts of similar risk, with their default rates.

    Spark counts accounts and defaults for each score; the cuts follow from these
    counts, at most one for each score from 300 to 850.
    """
    observed = application_defaults(applications, accounts, snapshots).where(
        F.col("defaulted").isNotNull() & F.col("fico_score").between(LOWEST_SCORE, HIGHEST_SCORE))
    counted = observed.groupBy("fico_score").agg(F.count(F.lit(1)), F.count_if("defaulted")).sort("fico_score").collect()
    scores, rows, defaults = ([r[i] for r in counted] for i in range(3))
    cuts = best_cuts(rows, defaults, min_share)
    bands = []
    if cuts:
        edges = [0, *cuts, len(scores)]
        tops = [LOWEST_SCORE - 1, *(scores[c - 1] for c in cuts), HIGHEST_SCORE]
        for t, tier in enumerate(TIERS):
            n, d = (sum(x[edges[t]:edges[t + 1]]) for x in (rows, defaults))
            rate = (Decimal(d) / n).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            bands.append((tier, tops[t] + 1, tops[t + 1], n, d, rate))
    schema = "risk_tier string, min_score int, max_score int, accounts bigint, defaults bigint, pd_rate decimal(5,4)"
    return applications.sparkSession.createDataFrame(bands, schema)


# ---------------------------------------------------------------- defaults over an account's life

def lifetime_default_curve(accounts: DataFrame, applications: DataFrame, bands: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Share of each tier's accounts that default by each month on book, though many are seen for part of their life only.

    An account counts as at risk from the month after its first snapshot to its
    default or last snapshot. Each month's rate applies to those that got so far.
    """
    late = F.when(F.col("delinquency_status") == "90+", F.col("snapshot_date"))
    seen = resolve_snapshot_restatements(snapshots).groupBy("account_id").agg(
        F.min("snapshot_date").alias("first"), F.max("snapshot_date").alias("latest"), F.min(late).alias("late"))
    seen = seen.where(F.col("late").isNull() | (F.col("late") > F.col("first")))
    lives = tier_at_opening(accounts, applications, bands).join(seen, "account_id").join(
        accounts.select("account_id", "origination_date"), "account_id")

    def month(date: Column) -> Column:
        return months_between_months(date, F.col("origination_date"))

    # Few lives differ in tier, first and last month, so months are spelled out after counting.
    alike = lives.groupBy(
        "risk_tier", month(F.col("first")).alias("first"), month(F.coalesce("late", "latest")).alias("last"), F.col("late").isNotNull().alias("defaulted"),
    ).agg(F.count(F.lit(1)).alias("accounts")).where(F.col("first") < F.col("last"))
    months = alike.withColumn("months_on_book", F.explode(F.sequence(F.col("first") + 1, F.col("last"))))
    ends = F.col("defaulted") & (F.col("months_on_book") == F.col("last"))
    counted = months.groupBy("risk_tier", "months_on_book").agg(
        F.sum("accounts").alias("at_risk"), F.sum(F.when(ends, F.col("accounts")).otherwise(0)).alias("defaults"))
    so_far = Window.partitionBy("risk_tier").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("cumulative_default", 1 - F.product(1 - F.col("defaults") / F.col("at_risk")).over(so_far))
