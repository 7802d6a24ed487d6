"""Outcomes of applications and what follows from them, against plain loops over the same rows.

Rows that are not read from the given tables are made up for the tests.
"""

import datetime as dt
from collections import defaultdict
from decimal import Decimal as Dec
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from credere.operators import fraud, outcomes, risk
from credere.operators.delinquency import STATUS_ORDER
from credere.plans import refresh, reports
from credere.sources.schema import ACCOUNT_SNAPSHOTS, ACCOUNTS, APPLICATIONS, CARD_TRANSACTIONS, SCHEMAS
from credere.sources.store import TableStore
from credere.sources.tables import read_table
from tests.compare import normalised


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


def table(spark, schema, given):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in given], schema)


def crowded(spark, seed=7):
    """Few applicants with many applications, accounts, snapshots and transactions on few days, so that ties abound."""
    r = Random(seed)
    start = dt.date(2023, 1, 30)

    def day(n=300):
        return start + dt.timedelta(days=r.randrange(0, n, 5))

    people = [None, 1, 2, 3, 4, 5, 6]
    apps = [{"application_id": i, "applicant_id": r.choice(people), "application_date": day(), "fico_score": r.choice([299, 300, 555, 640, 725, 849, 850, 851]),
             "dti_ratio": r.choice([None, Dec("-1"), Dec("0"), Dec("5"), Dec("5.01"), Dec("42.5"), Dec("100"), Dec("100.01")]),
             "requested_amount": r.choice([None, Dec("10.50"), Dec("2000")]), "decision_status": r.choice(["Approved", "Refer", "Declined", "approved", None])}
            for i in range(150)]
    accounts = [{"account_id": i, "applicant_id": r.choice(people), "origination_date": day()} for i in range(60)]
    snaps = [{"snapshot_id": i, "account_id": r.choice([None, *range(62)]), "snapshot_date": day(600),
              "delinquency_status": r.choice([None, "odd", "Current", "Current", "30", "60", "90+"])} for i in range(500)]
    tx = [{"transaction_id": i, "account_id": r.choice([None, *range(62)]), "transaction_date": day(), "amount": r.choice([None, Dec("-5"), Dec("1.10"), Dec("70")])}
          for i in range(800)]
    for t in tx:
        late = dt.timedelta(days=r.choice([0, 0, 1, 40, 200]), hours=r.randrange(24))
        t["ingested_at"] = dt.datetime.combine(t["transaction_date"], dt.time(), dt.timezone.utc) + late
    tx += tx[:50]
    return (table(spark, APPLICATIONS, apps), table(spark, ACCOUNTS, accounts), table(spark, ACCOUNT_SNAPSHOTS, snaps), table(spark, CARD_TRANSACTIONS, tx))


@pytest.fixture(scope="module", params=["crowded", "odd"])
def given(spark, request):
    if request.param == "crowded":
        return crowded(spark)
    root = request.getfixturevalue("odd")
    return tuple(read_table(spark, root, n) for n in ("applications", "accounts", "account_snapshots", "card_transactions"))


def links_by_turns(applications, accounts):
    """The application that each account takes, one account after the other."""
    free = defaultdict(list)
    for a in applications:
        if a.applicant_id is not None and a.decision_status in ("Approved", "Refer"):
            free[a.applicant_id].append(a)
    taken = {}
    for c in sorted(accounts, key=lambda c: (c.origination_date, c.account_id)):
        fits = [a for a in free[c.applicant_id] if a.application_date <= c.origination_date]
        if fits:
            best = max(fits, key=lambda a: (a.application_date, a.application_id))
            free[c.applicant_id].remove(best)
            taken[c.account_id] = best
    return taken


def twelve_months_after(day):
    return (dt.date(day.year + 1, day.month, 1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1) \
        if (day.month, day.day) == (2, 29) else day.replace(year=day.year + 1)


def histories(snapshots):
    """Each account's statuses by date; a later load replaces an earlier one."""
    seen = defaultdict(dict)
    for s in sorted(snapshots, key=lambda s: s.snapshot_id):
        seen[s.account_id][s.snapshot_date] = s.delinquency_status
    return seen


def defaulted(history):
    if not history or history[min(history)] == "90+":
        return None
    return any(s == "90+" and d <= twelve_months_after(min(history)) for d, s in history.items())


def test_accounts_take_their_applications_in_turn(given):
    applications, accounts = given[:2]
    taken = links_by_turns(applications.collect(), accounts.collect())
    expected = []
    for c in accounts.collect():
        a = taken.get(c.account_id)
        expected.append((c.account_id, *((a.application_id, a.application_date, a.fico_score, (c.origination_date - a.application_date).days) if a else [None] * 4)))
    found = outcomes.link_accounts_to_applications(accounts.repartition(3), applications.repartition(5))
    assert rows(found) == normalised(expected) and taken


def test_outcomes_know_only_earlier_days(given):
    applications, accounts, snapshots, transactions = (t.collect() for t in given)
    opened = {a.application_id: c for c, a in links_by_turns(applications, accounts).items()}
    history, spent, held, applied = histories(snapshots), defaultdict(list), defaultdict(list), defaultdict(list)
    for t in set(transactions):
        if t.amount is not None and t.amount > 0:
            spent[t.account_id].append(t)
    for c in accounts:
        held[c.applicant_id].append(c)
    for a in applications:
        applied[a.applicant_id].append(a.application_date)
    expected = []
    for a in applications:
        day, who = a.application_date, a.applicant_id
        before = [c.account_id for c in held[who] if c.origination_date < day] if who is not None else []
        ranks = [STATUS_ORDER.index(s) for c in before for d, s in history[c].items() if d < day and s in STATUS_ORDER]
        recent = sum((t.amount for c in before for t in spent[c] if day - dt.timedelta(days=90) <= t.transaction_date < day
                      and t.ingested_at.date() < day), Dec(0))
        account = opened.get(a.application_id)
        expected.append((
            *a[:7], sum(d < day for d in applied[who]) if who is not None else 0, len(before), STATUS_ORDER[max(ranks)] if ranks else None,
            recent, account, None if account is None else defaulted(history[account])))
    assert rows(outcomes.underwriting_outcomes(*given)) == normalised(expected)


def test_every_cutoff_counts_what_passes(given):
    applications, accounts, snapshots, _ = given
    known = outcomes.application_defaults(applications, accounts, snapshots).collect()
    found = {(r.min_fico, int(r.max_dti)): r for r in outcomes.policy_cutoff_tradeoff(applications, accounts, snapshots).collect()}
    assert len(found) == 56 * 20

    def pct(part, whole):
        return (Dec(100 * part) / whole).quantize(Dec("0.01"), "ROUND_HALF_UP") if whole else None

    for score in (300, 310, 550, 640, 720, 850):
        for cap in (5, 10, 45, 100):
            fit = [a for a in known if score <= a.fico_score <= 850 and a.dti_ratio is not None and a.dti_ratio <= cap]
            seen = [a.defaulted for a in fit if a.defaulted is not None]
            assert tuple(found[score, cap])[2:] == (
                len(fit), pct(len(fit), len(known)), sum((a.requested_amount or 0 for a in fit), Dec(0)), len(seen), sum(seen), pct(sum(seen), len(seen)))


def test_cutoffs_without_applications(spark):
    empty = [table(spark, s, []) for s in (APPLICATIONS, ACCOUNTS, ACCOUNT_SNAPSHOTS)]
    found = outcomes.policy_cutoff_tradeoff(*empty)
    assert found.count() == 1120 and {tuple(r)[2:] for r in found.collect()} == {(0, None, 0, 0, 0, None)}
    assert outcomes.recalibrate_score_bands(*empty).isEmpty()


# ---------------------------------------------------------------- score bands

def cuts_by_trial(n, d, min_share):
    best = None
    for cuts in combinations(range(1, len(n)), 3):
        edges = [0, *cuts, len(n)]
        tiers = [(sum(n[a:b]), sum(d[a:b])) for a, b in zip(edges, edges[1:])]
        rates = [Fraction(y, x) for x, y in tiers]
        if all(x >= Fraction(min_share) * sum(n) for x, _ in tiers) and rates == sorted(rates, reverse=True):
            spread = sum(y - Fraction(y * y, x) for x, y in tiers)
            best = min(best or (spread, cuts), (spread, cuts))
    return best and best[1]


@pytest.mark.parametrize("seed", range(60))
def test_cuts_are_the_best_of_all(seed):
    r = Random(seed)
    n = [r.randint(1, 6) for _ in range(r.randint(1, 13))]
    falling = seed % 3
    d = [min(x, r.randint(0, max(0, x - falling * i // 4))) if seed % 7 else 0 for i, x in enumerate(n)]
    for share in ("0", "0.05", "0.2"):
        assert outcomes.best_cuts(n, d, share) == cuts_by_trial(n, d, share)


def test_new_bands_cover_all_scores(spark, sf001):
    bands = reports.recalibrate_score_bands(spark, sf001).sort("min_score").collect()
    assert [b.risk_tier for b in bands] == outcomes.TIERS
    assert (bands[0].min_score, bands[-1].max_score) == (300, 850)
    assert all(a.max_score + 1 == b.min_score and a.pd_rate >= b.pd_rate for a, b in zip(bands, bands[1:]))
    known = outcomes.application_defaults(*(read_table(spark, sf001, n) for n in ("applications", "accounts", "account_snapshots")))
    seen = known.where(F.col("defaulted").isNotNull() & F.col("fico_score").between(300, 850))
    assert (sum(b.accounts for b in bands), sum(b.defaults for b in bands)) == (seen.count(), seen.where("defaulted").count())


# ---------------------------------------------------------------- reports

def test_fraud_by_category_adds_up_to_the_evaluation(spark, odd):
    feed = read_table(spark, odd, "card_transactions")
    total = fraud.fraud_detector_evaluation(feed).first()
    per = fraud.merchant_category_fraud_rate(feed).collect()
    tp, fp, fn, tn = tuple(total)[:4]
    assert (sum(r.labelled_transactions for r in per), sum(r.confirmed_fraud for r in per)) == (tp + fp + fn + tn, tp + fn)
    assert (sum(r.alerts for r in per), sum(r.confirmed_alerts for r in per)) == (tp + fp, tp)
    assert len({r.category for r in per}) == len(per)
    top = max(per, key=lambda r: r.alerts)
    assert top.fraud_rate_pct == (Dec(100 * top.confirmed_fraud) / top.labelled_transactions).quantize(Dec("0.0001"), "ROUND_HALF_UP")
    assert top.alert_precision_pct == (Dec(100 * top.confirmed_alerts) / top.alerts).quantize(Dec("0.01"), "ROUND_HALF_UP")


def test_nothing_drawn_leaves_the_exposure(spark, sf0001):
    tables = [read_table(spark, sf0001, n) for n in ("accounts", "applications", "fico_bands")]
    exposure = rows(risk.exposure_by_tier(*tables).select("risk_tier", "total_exposure"))
    assert rows(risk.exposure_at_default_projection(*tables, ccf="0").select("risk_tier", "projected_ead")) == exposure


# ---------------------------------------------------------------- stored links and deletion

def test_links_are_stored(spark, tmp_path, odd):
    store = TableStore(spark, str(tmp_path / "store"))
    found = refresh.link_accounts_to_applications_into(spark, odd, store)
    assert rows(found) == rows(store.read("account_applications"))
    assert found.count() == read_table(spark, odd, "accounts").count()


def test_expired_applicants_are_gone_from_the_store(spark, tmp_path, odd):
    store = TableStore(spark, str(tmp_path / "store"))
    given = {n: read_table(spark, odd, n) for n in ("applicants", "applications", "accounts")}
    found = refresh.purge_expired_applicants_into(spark, odd, store)
    newest = given["applications"].agg(F.max("application_date")).first()[0]
    cutoff = spark.range(1).select(F.add_months(F.lit(newest), -25)).first()[0]
    customers = {c.applicant_id for c in given["accounts"].collect()}
    dates = defaultdict(list)
    for a in given["applications"].collect():
        dates[a.applicant_id].append(a.application_date)
    gone = {p: d for p, d in dates.items() if p is not None and p not in customers and max(d) < cutoff}
    assert rows(found) == normalised([(p, max(d), len(d)) for p, d in gone.items()]) and gone

    for name in ("applicants", "applications"):
        kept = [tuple(r) for r in given[name].collect() if r.applicant_id not in gone]
        assert rows(store.read(name, SCHEMAS[name])) == normalised(kept)
        # No file anywhere in the store still holds them.
        files = spark.read.schema(SCHEMAS[name]).option("recursiveFileLookup", True).parquet(store.table_dir(name))
        assert files.count() == len(kept)
    assert refresh.purge_expired_applicants_into(spark, odd, store).isEmpty()


def test_versions_of_earlier_runs_are_named(spark, tmp_path, sf0001):
    root = str(tmp_path / "store")
    TableStore(spark, root).replace("applicants", read_table(spark, sf0001, "applicants"))
    with pytest.warns(UserWarning, match="earlier runs"):
        refresh.purge_expired_applicants_into(spark, sf0001, TableStore(spark, root))
    with pytest.raises(ValueError):
        refresh.purge_expired_applicants_into(spark, sf0001, TableStore(spark, root), retention_months=0)
