"""Hand-worked cases for decision boundaries, exposure, delinquency and the fraud window.

The rows are made up for these tests; the expected values follow from the
policy and the report definitions.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from credere.operators import delinquency as D
from credere.operators import fraud as FR
from credere.operators import generate as G
from credere.operators import quality as Q
from credere.operators import risk as R
from credere.operators import underwriting as U
from credere.sources.policy import standard_bands, standard_rules
from credere.sources.schema import ACCOUNT_SNAPSHOTS, ACCOUNTS, APPLICATIONS, CARD_TRANSACTIONS

D0 = dt.date(2024, 1, 1)

# (id, fico_score, dti_ratio, expected tier or None, expected status or None)
BOUNDARIES = [
    (1, 299, "10.00", None, None),
    (2, 300, "10.00", "High Risk", "Declined"),
    (3, 579, "100.00", "High Risk", "Declined"),
    (4, 579, "100.01", "High Risk", None),
    (5, 580, "45.00", "Near Prime", "Refer"),
    (6, 580, "45.01", "Near Prime", None),
    (7, 639, "10.00", "Near Prime", "Refer"),
    (8, 640, "10.00", "Prime", "Refer"),
    (9, 641, "50.00", "Prime", "Approved"),
    (10, 679, "50.01", "Prime", None),
    (11, 680, "40.00", "Super Prime", "Approved"),
    (12, 680, "40.01", "Super Prime", None),
    (13, 850, "0.00", "Super Prime", "Approved"),
    (14, 851, "10.00", None, None),
    (15, 700, None, "Super Prime", None),
]


def applications(spark, cases=BOUNDARIES):
    rows = [
        (i, i, D0, Decimal("1000.00"), score, Decimal("50000.00"), Decimal(dti) if dti else None, None, None)
        for i, score, dti, _, _ in cases
    ]
    return spark.createDataFrame(rows, APPLICATIONS)


def test_decision_boundaries(spark):
    apps = applications(spark)
    rules = standard_rules(spark, D0)
    decided = {r.application_id: (r.decision_status, r.decision_reason_code) for r in U.apply_decisions(apps, rules).collect()}
    for i, _, _, _, status in BOUNDARIES:
        assert decided[i][0] == status, i
        assert decided[i][1] == ("RULE_V1" if status else None), i
    assert U.evaluate_rules(apps, rules).count() == 8
    tiers = {r.application_id: r.risk_tier for r in U.assign_risk_tier(apps, standard_bands(spark)).collect()}
    assert tiers == {i: t for i, _, _, t, _ in BOUNDARIES if t}


def test_apply_decisions_is_idempotent_and_keeps_rows(spark):
    apps = applications(spark)
    rules = standard_rules(spark, D0)
    once = U.apply_decisions(apps, rules)
    twice = U.apply_decisions(once, rules)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == apps.count()


def test_approval_rate_by_tier(spark):
    decided = U.apply_decisions(applications(spark), standard_rules(spark, D0))
    out = {r.risk_tier: (r.total_applications, r.approvals, r.approval_rate_pct)
           for r in U.approval_rate_by_tier(decided, standard_bands(spark)).collect()}
    assert out == {
        "High Risk": (3, 0, Decimal("0.00")),
        "Near Prime": (3, 0, Decimal("0.00")),
        "Prime": (3, 1, Decimal("33.33")),
        "Super Prime": (4, 2, Decimal("50.00")),
    }


def test_policy_versions_as_of(spark):
    base = standard_rules(spark, dt.date(2023, 1, 1))
    v2 = spark.createDataFrame(
        [(5, 680, 850, Decimal("40.00"), "Refer", 2, dt.date(2023, 7, 1))], base.schema
    )
    rules = base.unionByName(v2)
    cases = [(1, 700, dt.date(2022, 12, 31)), (2, 700, dt.date(2023, 6, 30)), (3, 700, dt.date(2023, 7, 1)),
             (4, 650, dt.date(2023, 7, 1))]
    rows = [(i, i, d, None, s, None, Decimal("30.00"), None, None) for i, s, d in cases]
    apps = spark.createDataFrame(rows, APPLICATIONS)
    today = {r.application_id: (r.decision_status, r.decision_reason_code) for r in U.apply_decisions(apps, rules).collect()}
    as_of = {r.application_id: (r.decision_status, r.decision_reason_code)
             for r in U.apply_decisions_as_of(apps, rules).collect()}
    assert today == {1: ("Refer", "RULE_V2"), 2: ("Refer", "RULE_V2"), 3: ("Refer", "RULE_V2"),
                     4: ("Approved", "RULE_V1")}
    assert as_of == {1: (None, None), 2: ("Approved", "RULE_V1"), 3: ("Refer", "RULE_V2"), 4: (None, None)}


def test_expected_loss_counts_each_application(spark):
    decided = U.apply_decisions(applications(spark), standard_rules(spark, D0))
    accounts = spark.createDataFrame([
        (1, 9, D0, Decimal("5000.00"), Decimal("1000.00"), Decimal("0.1000")),
        (2, 11, D0, Decimal("5000.00"), Decimal("10.00"), Decimal("0.0001")),
        (3, 13, D0, Decimal("5000.00"), Decimal("2000.00"), Decimal("0.0002")),
        (4, 2, D0, Decimal("5000.00"), Decimal("100.00"), Decimal("0.5000")),
        (5, 5, D0, Decimal("5000.00"), None, None),
        (6, 14, D0, Decimal("5000.00"), Decimal("500.00"), Decimal("0.2000")),
    ], ACCOUNTS)
    bands = standard_bands(spark)
    el = {r.account_id: r.expected_loss for r in R.expected_loss(accounts, decided, bands).collect()}
    assert el == {1: Decimal("13.50"), 2: Decimal("0.05"), 3: Decimal("9.00"), 4: Decimal("3.60"), 5: None}
    exposure = {r.risk_tier: (r.account_count, r.total_exposure, r.avg_utilization)
                for r in R.exposure_by_tier(accounts, decided, bands).collect()}
    assert exposure["Super Prime"] == (2, Decimal("2010.00"), Decimal("0.0002"))
    assert exposure["Near Prime"] == (1, None, None)
    # A second application of applicant 9 with score 500 counts account 1 again.
    extra = spark.createDataFrame(
        [(99, 9, D0, None, 500, None, Decimal("10.00"), None, None)], APPLICATIONS
    )
    twice = R.expected_loss(accounts, decided.unionByName(extra), bands).where(F.col("account_id") == 1)
    assert sorted(r.expected_loss for r in twice.collect()) == [Decimal("13.50"), Decimal("36.00")]


def test_delinquency_roll_and_distribution(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    snaps = spark.createDataFrame([
        (1, 1, d1, "Current", 0, None), (2, 1, d2, "30", 30, None), (3, 1, d3, "60", 60, None),
        (4, 2, d1, "Current", 0, None), (5, 2, d3, "Current", 0, None),
        (6, 3, d1, "30", 30, None), (7, 3, d2, "90+", 90, None),
        (8, 4, d3, None, None, None),
    ], ACCOUNT_SNAPSHOTS)
    prior = {r.snapshot_id: r.prior_status for r in D.delinquency_roll(snaps).collect()}
    assert prior == {1: None, 2: "Current", 3: "30", 4: None, 5: "Current", 6: None, 7: "30", 8: None}
    dist = {r.delinquency_status: (r.account_count, r.percentage_of_portfolio)
            for r in D.delinquency_distribution(snaps).collect()}
    assert dist == {"60": (1, Decimal("33.33")), "Current": (1, Decimal("33.33")), None: (1, Decimal("33.33"))}
    matrix = {(r.prior_status, r.delinquency_status): (r.transitions, r.roll_rate_pct)
              for r in D.roll_rate_matrix(snaps).collect()}
    assert matrix == {("Current", "30"): (1, Decimal("50.00")), ("Current", "Current"): (1, Decimal("50.00")),
                      ("30", "60"): (1, Decimal("50.00")), ("30", "90+"): (1, Decimal("50.00"))}


def _fraud_last_row(spark, amounts, same_day=False):
    rows = [
        (i + 1, 7, D0 if same_day else D0 + dt.timedelta(days=i), Decimal(a), "Retail", False,
         dt.datetime(2024, 1, 1, 12))
        for i, a in enumerate(amounts)
    ]
    df = spark.createDataFrame(rows, CARD_TRANSACTIONS)
    out = FR.fraud_anomalies(df).orderBy(F.col("transaction_id").desc()).first()
    return out.rolling_avg, out.rolling_stddev, out.anomaly_flag


def test_fraud_window_cases(spark):
    cases = [
        (["10"], Decimal("10.000000"), None, 0),
        (["10"] * 31, Decimal("10.000000"), 0.0, 0),
        (["10"] * 9 + ["1000"], Decimal("109.000000"), 313.065488, 0),
        (["10"] * 10 + ["1000"], Decimal("100.000000"), 298.496231, 1),
        (["1000"] * 10 + ["10"], Decimal("910.000000"), 298.496231, 0),
        (["1000"] + ["10"] * 29 + ["20"], Decimal("42.258065"), 177.758444, 0),
        (["1000"] + ["10"] * 30 + ["20"], Decimal("10.322581"), 1.796053, 1),
    ]
    for amounts, mean, sd, flag in cases:
        for same_day in (False, True):
            got = _fraud_last_row(spark, amounts, same_day)
            assert got[0] == mean and got[2] == flag, (amounts, got)
            assert (got[1] is None) if sd is None else abs(got[1] - sd) < 1e-6, (amounts, got)


def test_generators_are_repeatable_and_lawful(spark):
    people = G.generate_applicants(spark, 200, seed=7)
    again = G.generate_applicants(spark, 200, seed=7).repartition(5)
    assert sorted(map(tuple, people.collect())) == sorted(map(tuple, again.collect()))
    apps = U.apply_decisions(G.generate_applications(people, D0, seed=7), standard_rules(spark, D0))
    accounts = G.originate_accounts(apps, seed=7)
    snaps = G.generate_snapshots(accounts, D0, seed=7)
    tx = G.inject_fraud(G.generate_transactions(accounts, D0, seed=7), n=20, seed=7)
    n_acc = accounts.count()
    assert n_acc == apps.where(F.col("decision_status") == "Approved").count()
    assert snaps.count() == 12 * n_acc and tx.count() == 50 * n_acc
    assert tx.where("fraud_flag").count() == min(20, 50 * n_acc)
    tables = {
        "fico_bands": standard_bands(spark), "decision_rules": standard_rules(spark, D0), "applicants": people,
        "applications": apps, "accounts": accounts, "account_snapshots": snaps,
        "card_transactions": tx.withColumn("ingested_at", F.lit(None).cast("timestamp")),
    }
    for check in (Q.check_primary_keys, Q.check_foreign_keys, Q.check_not_null):
        assert check(tables).agg(F.sum("violations")).first()[0] == 0
