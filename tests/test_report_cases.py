"""Small reports worked out by hand. All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal as Dec

from credere.operators import delinquency, fraud, risk, transactions, underwriting
from credere.sources.policy import standard_bands
from credere.sources.schema import ACCOUNT_SNAPSHOTS, ACCOUNTS, APPLICATIONS, CARD_TRANSACTIONS


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def day(month, number):
    return dt.date(2024, month, number)


def test_activity_before_opening(spark):
    accounts = table(spark, ACCOUNTS, [{"account_id": 1, "origination_date": day(1, 10)}, {"account_id": 2}])
    dated = [(1, 1, 8), (2, 1, 8), (2, 1, 8), (3, 1, 9), (4, 1, 10), (5, 2, 1)]  # the third row copies the second
    rows = [{"transaction_id": i, "account_id": 1, "transaction_date": day(m, d), "amount": Dec(5)} for i, m, d in dated]
    rows += [{"transaction_id": 9, "account_id": 2, "transaction_date": day(1, 1)}, {"transaction_id": 10, "account_id": 1}]
    found = transactions.check_activity_dates(table(spark, CARD_TRANSACTIONS, rows), accounts).collect()
    assert [tuple(r) for r in found] == [(1, day(1, 10), 3, day(1, 8))]


def test_alerts_and_their_evaluation(spark):
    amounts = [10] * 30 + [1000]
    rows = [
        {"transaction_id": i, "account_id": 1, "transaction_date": day(1, 1 + i), "amount": Dec(a), "fraud_flag": i in (3, 30)}
        for i, a in enumerate(amounts)
    ]
    feed = table(spark, CARD_TRANSACTIONS, rows)
    alerts = {r.period: tuple(r)[1:] for r in fraud.fraud_alert_volume(feed).collect()}
    assert alerts[day(1, 31)] == (1, 1, Dec("1000.00"), 1, Dec("100.00"))
    assert len(alerts) == 31 and sum(a[1] for a in alerts.values()) == 1
    assert tuple(fraud.fraud_detector_evaluation(feed).first()) == (1, 0, 1, 29, 1.0, 0.5)


def test_utilization_counts_an_account_for_each_application(spark):
    applications = table(spark, APPLICATIONS, [{"applicant_id": i, "fico_score": 650} for i in (1, 1, 2)])
    accounts = table(spark, ACCOUNTS, [
        {"applicant_id": 1, "current_balance": Dec(50), "credit_limit": Dec(100), "utilization_ratio": Dec("0.5")},
        {"applicant_id": 2, "current_balance": Dec(0), "credit_limit": Dec(300), "utilization_ratio": Dec(0)},
    ])
    found = risk.utilization_by_tier(accounts, applications, standard_bands(spark)).collect()
    assert [tuple(r) for r in found] == [("Prime", Dec("0.3333"), Dec("0.2000"))]


def test_approval_rate_changes_from_the_last_month_with_applications(spark):
    decided = [(1, "Approved"), (1, "Declined"), (3, "Approved"), (3, "Approved"), (3, "Approved"), (3, None)]
    rows = [{"fico_score": 650, "application_date": day(m, 5), "decision_status": s} for m, s in decided]
    found = underwriting.approval_rate_stability(table(spark, APPLICATIONS, rows), standard_bands(spark)).orderBy("month").collect()
    assert [(r.month, r.approval_rate_pct, r.change_pp) for r in found] == [
        (day(1, 1), Dec("50.00"), None), (day(3, 1), Dec("75.00"), Dec("25.00"))]


def test_projection_applies_the_observed_moves(spark):
    current, late = delinquency.STATUS_ORDER[:2]
    seen = [(1, 1, current), (1, 2, late), (2, 1, current), (2, 2, current)]
    rows = [{"account_id": a, "snapshot_date": day(m, 1), "delinquency_status": s} for a, m, s in seen]
    found = delinquency.roll_rate_projection(table(spark, ACCOUNT_SNAPSHOTS, rows), horizon=2).collect()
    shares = {(r.month_ahead, r.delinquency_status): r.share for r in found}
    assert (shares[1, current], shares[1, late], shares[2, current], shares[2, late]) == (0.25, 0.75, 0.125, 0.875)
    empty = delinquency.roll_rate_projection(table(spark, ACCOUNT_SNAPSHOTS, [])).collect()
    assert len(empty) == 24 and {r.share for r in empty} == {0.0}
