"""Underwriting: banding, rule evaluation, decisions and approval reports.

Rules are matched by score range and DTI cap. To pick one winning rule per
application without shuffling the applications, the rule table is compiled
into a *score lookup*: one row per integer score holding the rules that cover
it, sorted by priority. The lookup is as large as the scores the policy
covers (a few hundred rows), so it is broadcast after a size check and the
winner is the first rule of the array whose DTI cap admits the application.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import broadcast_if_small, expand_intervals, join_point_in_interval
from credere.functions.numeric import pct_half_up
from credere.sources.schema import APPLICATIONS

APPLICATION_COLUMNS = [f.name for f in APPLICATIONS.fields]
APPROVED = "Approved"
REASON_PREFIX = "RULE_V"


# ---------------------------------------------------------------- banding

def assign_risk_tier(applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Every application row paired with each band containing its score (both ends inclusive).

    Unbanded or null scores give no row; overlapping bands give one row each.
    """
    b = bands.select(
        F.col("min_score").alias("__lo"), F.col("max_score").alias("__hi"), F.col("risk_tier")
    )
    joined = join_point_in_interval(applications, "fico_score", b, "__lo", "__hi", "inner")
    return joined.drop("__lo", "__hi")


# ---------------------------------------------------------------- rule matching

def _matches(rule: Column, dti: Column) -> Column:
    return dti <= rule["max_dti"]


def evaluate_rules(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (application, rule) with the score in range and DTI at most the cap.

    Versions and dates are ignored; null DTI or null caps never match.
    """
    r = rules.select(
        F.col("rule_id"), F.col("min_fico").alias("__lo"), F.col("max_fico").alias("__hi"),
        F.col("max_dti").alias("__cap"), F.col("decision_outcome"),
    )
    a = applications.select("application_id", "fico_score", "dti_ratio")
    joined = join_point_in_interval(a, "fico_score", r, "__lo", "__hi", "inner")
    return joined.where(F.col("dti_ratio") <= F.col("__cap")).select("application_id", "rule_id", "decision_outcome")


def score_lookup(rules: DataFrame, applications: DataFrame, by_version: bool = False) -> DataFrame:
    """Compile rules into one row per score (and version) with the covering rules as an array.

    Without ``by_version`` the array is ordered by priority: highest
    ``rule_version`` first, then lowest ``rule_id``. With it, rows are per
    (rule_version, score) and ordered by ``rule_id``.
    """
    expanded = expand_intervals(
        rules, "min_fico", "max_fico", "score", applications.select("fico_score"), "fico_score"
    )
    entry = F.struct(
        (-F.col("rule_version")).alias("rank"),
        F.col("rule_id"),
        F.col("max_dti"),
        F.col("decision_outcome"),
        F.col("rule_version"),
    )
    if by_version:
        entry = F.struct(
            F.col("rule_id"), F.col("max_dti"), F.col("decision_outcome"), F.col("rule_version")
        )
        keys = ["rule_version", "score"]
    else:
        keys = ["score"]
    return expanded.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("rules"))


def _winner_columns(applications: DataFrame, lookup: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Attach ``__winner`` (first matching rule or null) and ``__matching`` (int count)."""
    lk = broadcast_if_small(lookup)
    cond = None
    for left_col, right_col in on:
        c = applications[left_col] == lk[right_col]
        cond = c if cond is None else cond & c
    joined = applications.join(lk, cond, "left")
    dti = F.col("dti_ratio")
    matching = F.filter(F.col("rules"), lambda r: _matches(r, dti))
    joined = joined.withColumn("__matching", F.coalesce(F.size(matching), F.lit(0)).cast("int"))
    joined = joined.withColumn("__winner", F.get(matching, 0))
    return joined.drop("rules", *[rc for _, rc in on if rc not in applications.columns])


def _decide(df: DataFrame) -> DataFrame:
    won = F.col("__winner").isNotNull()
    return df.withColumns({
        "decision_status": F.when(won, F.col("__winner.decision_outcome")).otherwise(F.col("decision_status")),
        "decision_reason_code": F.when(
            won, F.concat(F.lit(REASON_PREFIX), F.col("__winner.rule_version").cast("string"))
        ).otherwise(F.col("decision_reason_code")),
    })


def apply_decisions(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Decide every application by its winning rule, ignoring effective dates.

    Winner: highest ``rule_version``, then lowest ``rule_id``, among matching
    rules. Unmatched rows keep their stored decision. Row count and other
    columns are unchanged, and applying it twice equals applying it once.
    """
    lookup = score_lookup(rules, applications)
    with_winner = _winner_columns(applications, lookup, [("fico_score", "score")])
    return _decide(with_winner).select(*applications.columns)


# ---------------------------------------------------------------- policy versions

def policy_versions(rules: DataFrame) -> DataFrame:
    """Version periods: ``rule_version, starts_on, ends_on`` (exclusive; null while in force).

    A version starts on the latest ``effective_date`` of its rules and lasts
    until the next later start. Of two versions starting the same day the
    higher governs, and the other never does.
    """
    starts = rules.groupBy("rule_version").agg(F.max("effective_date").alias("starts_on"))
    per_day = starts.groupBy("starts_on").agg(F.max("rule_version").alias("rule_version"))
    # The policy table holds a handful of versions, so one ordered partition is fine.
    order = Window.orderBy("starts_on")
    return per_day.select(
        "rule_version", "starts_on", F.lead("starts_on").over(order).alias("ends_on")
    )


def with_governing_version(applications: DataFrame, rules: DataFrame, name: str = "governing_version") -> DataFrame:
    """Add the rule version in force on ``application_date`` (null before the first version)."""
    versions = policy_versions(rules).select(
        F.col("rule_version").alias(name),
        F.unix_date("starts_on").alias("__from"),
        F.coalesce(F.unix_date("ends_on") - 1, F.lit(2 ** 31 - 1)).alias("__to"),
    )
    joined = join_point_in_interval(
        applications, F.unix_date(F.col("application_date")), versions, "__from", "__to", "left"
    )
    return joined.drop("__from", "__to")


def _as_of_winner(applications: DataFrame, rules: DataFrame) -> DataFrame:
    governed = with_governing_version(applications, rules, "__version")
    lookup = score_lookup(rules, applications, by_version=True)
    return _winner_columns(governed, lookup, [("__version", "rule_version"), ("fico_score", "score")])


def apply_decisions_as_of(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Decide each application under the policy version in force on its application date.

    Only that version's rules match; the lowest matching ``rule_id`` wins. No
    governing version or no match keeps the stored values.
    """
    return _decide(_as_of_winner(applications, rules)).select(*applications.columns)


def underwrite_pending(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Decide only applications without a stored decision, as ``apply_decisions_as_of`` would.

    Decided rows, and pending rows that no rule matches, are returned as stored.
    """
    w = _as_of_winner(applications, rules)
    won = F.col("decision_status").isNull() & F.col("__winner").isNotNull()
    return w.withColumns({
        "decision_status": F.when(won, F.col("__winner.decision_outcome")).otherwise(F.col("decision_status")),
        "decision_reason_code": F.when(
            won, F.concat(F.lit(REASON_PREFIX), F.col("__winner.rule_version").cast("string"))
        ).otherwise(F.col("decision_reason_code")),
    }).select(*applications.columns)


# ---------------------------------------------------------------- audits

def decision_audit(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Trace each stored decision to today's winning rule; count matches for gaps and overlaps."""
    lookup = score_lookup(rules, applications)
    w = _winner_columns(applications, lookup, [("fico_score", "score")])
    return w.select(
        "application_id",
        "decision_status",
        "decision_reason_code",
        F.col("__winner.rule_id").alias("rule_id"),
        F.col("__winner.rule_version").alias("rule_version"),
        F.col("__matching").alias("matching_rules"),
        F.col("decision_status").eqNullSafe(F.col("__winner.decision_outcome")).alias("consistent"),
    )


def decision_audit_as_of(applications: DataFrame, rules: DataFrame) -> DataFrame:
    """Check each stored decision against the version in force on its application date."""
    w = _as_of_winner(applications, rules)
    expected = F.col("__winner.decision_outcome")
    return w.select(
        "application_id",
        "application_date",
        "decision_status",
        "decision_reason_code",
        F.col("__version").alias("governing_version"),
        F.col("__matching").alias("matching_rules"),
        F.col("__winner.rule_id").alias("rule_id"),
        expected.alias("expected_status"),
        F.col("decision_status").eqNullSafe(expected).alias("consistent"),
    )


def decision_rule_coverage(rules: DataFrame, low: int = 300, high: int = 850) -> DataFrame:
    """Scores in [low, high] that a version leaves uncovered (0 rules) or covers with 2 or more.

    DTI caps are ignored for coverage; rules without a cap are counted and
    reported separately.
    """
    clipped = rules.select(
        "rule_version", "decision_outcome", "max_dti",
        F.greatest(F.col("min_fico"), F.lit(low)).alias("__lo"),
        F.least(F.col("max_fico"), F.lit(high)).alias("__hi"),
    )
    covering = (
        clipped.where(F.col("__lo") <= F.col("__hi"))
        .withColumn("fico_score", F.explode(F.sequence("__lo", "__hi")))
        .groupBy("rule_version", "fico_score")
        .agg(
            F.count(F.lit(1)).cast("int").alias("covering_rules"),
            F.count_if(F.col("max_dti").isNull()).cast("int").alias("uncapped_rules"),
            F.array_sort(F.collect_set("decision_outcome")).alias("outcomes"),
        )
    )
    grid = rules.select("rule_version").distinct().withColumn(
        "fico_score", F.explode(F.sequence(F.lit(low), F.lit(high)))
    )
    out = grid.join(covering, ["rule_version", "fico_score"], "left").select(
        "rule_version",
        "fico_score",
        F.coalesce("covering_rules", F.lit(0)).alias("covering_rules"),
        F.coalesce("uncapped_rules", F.lit(0)).alias("uncapped_rules"),
        F.coalesce("outcomes", F.array().cast(T.ArrayType(T.StringType()))).alias("outcomes"),
    )
    return out.where((F.col("covering_rules") == 0) | (F.col("covering_rules") >= 2))


def policy_change_impact(applications: DataFrame, rules: DataFrame, version: int | None = None) -> DataFrame:
    """Stored decision versus the decision of one policy version (default: the highest), dates ignored."""
    if version is None:
        chosen = rules.where(F.col("rule_version") == rules.select(F.max("rule_version")).scalar())
    else:
        chosen = rules.where(F.col("rule_version") == F.lit(version))
    lookup = score_lookup(chosen, applications, by_version=True).drop("rule_version")
    w = _winner_columns(applications, lookup, [("fico_score", "score")])
    return (
        w.select(
            F.col("decision_status").alias("stored_status"),
            F.col("__winner.decision_outcome").alias("new_status"),
            "requested_amount",
        )
        .groupBy("stored_status", "new_status")
        .agg(F.count(F.lit(1)).alias("applications"), F.sum("requested_amount").alias("requested_total"))
    )


# ---------------------------------------------------------------- approval reports

def approval_rate_by_tier(applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Applications, approvals and approval rate (half up, 2 decimals) per risk tier."""
    banded = assign_risk_tier(applications.select("fico_score", "decision_status"), bands)
    agg = banded.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.col("decision_status") == APPROVED).alias("approvals"),
    )
    return agg.withColumn("approval_rate_pct", pct_half_up(F.col("approvals"), F.col("total_applications")))


def approval_rate_stability(applications: DataFrame, bands: DataFrame) -> DataFrame:
    """Monthly approval rate per tier and its change from the tier's previous month with applications."""
    banded = assign_risk_tier(applications.select("fico_score", "decision_status", "application_date"), bands)
    monthly = banded.groupBy("risk_tier", F.trunc("application_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_applications"),
        F.count_if(F.col("decision_status") == APPROVED).alias("approvals"),
    )
    monthly = monthly.withColumn("approval_rate_pct", pct_half_up(F.col("approvals"), F.col("total_applications")))
    by_tier = Window.partitionBy("risk_tier").orderBy("month")
    change = (F.col("approval_rate_pct") - F.lag("approval_rate_pct").over(by_tier)).cast(T.DecimalType(6, 2))
    return monthly.withColumn("change_pp", change)


def decision_mix_by_month(applications: DataFrame) -> DataFrame:
    """Applications and requested amount per month and stored decision, with the decision's share."""
    monthly = applications.groupBy(
        F.trunc("application_date", "month").alias("month"), F.col("decision_status")
    ).agg(F.count(F.lit(1)).alias("applications"), F.sum("requested_amount").alias("requested_total"))
    per_month = Window.partitionBy("month")
    return monthly.withColumn(
        "share_pct", pct_half_up(F.col("applications"), F.sum("applications").over(per_month))
    )


def score_mix_drift(applications: DataFrame, bands: DataFrame, baseline_months: int = 12, smallest_share: float = 0.0001) -> DataFrame:
    """Population stability index of each later month's risk-tier mix against that of the first months.

    The index adds up (share - baseline share) x ln(share / baseline share) over
    the tiers, with ``smallest_share`` in place of 0. It is 0 for equal mixes and
    usually taken as a warning from 0.1 and as a shift from 0.25.
    """
    # The policy names a handful of tiers.
    tiers = [r[0] for r in bands.select("risk_tier").distinct().sort("risk_tier").collect()]
    banded = assign_risk_tier(applications.select("fico_score", "application_date"), bands)
    monthly = banded.groupBy(F.trunc("application_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("applications"), *[F.count_if(F.col("risk_tier") == t).alias(f"in_{i}") for i, t in enumerate(tiers)])
    # One row per month reaches this window.
    every = Window.partitionBy(F.lit(1))
    first = F.col("month") < F.add_months(F.min("month").over(every), baseline_months)
    base = {c: F.sum(F.when(first, F.col(c))).over(every) for c in monthly.columns[1:]}

    def share(part: Column, whole: Column) -> Column:
        return F.when(part == 0, F.lit(smallest_share)).otherwise(part / whole)

    drift = F.lit(0.0)
    for i in range(len(tiers)):
        now, then = share(F.col(f"in_{i}"), F.col("applications")), share(base[f"in_{i}"], base["applications"])
        drift = drift + (now - then) * F.ln(now / then)
    return monthly.select("month", "applications", drift.alias("drift"), first.alias("baseline")).where(~F.col("baseline")).drop("baseline")


def expired_applicants(applications: DataFrame, accounts: DataFrame, retention_months: int) -> DataFrame:
    """Applicants without an account whose last application is over ``retention_months`` older than the newest of all."""
    newest = applications.select(F.max("application_date")).scalar()
    last = applications.where(F.col("applicant_id").isNotNull()).groupBy("applicant_id").agg(
        F.max("application_date").alias("last_application_date"), F.count(F.lit(1)).alias("deleted_applications"))
    return last.where(F.col("last_application_date") < F.add_months(newest, -retention_months)).join(
        accounts.select("applicant_id"), "applicant_id", "left_anti")
