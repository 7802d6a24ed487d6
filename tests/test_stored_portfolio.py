"""Appending, retention, refreshing and losses. All rows are made up for the tests unless read from the given tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from credere.operators import quality, risk
from credere.operators.delinquency import latest_snapshot
from credere.operators.losses import add_defaults, portfolio_loss_distribution
from credere.plans import generation, loads, refresh
from credere.sources.schema import ACCOUNTS, APPLICATIONS, FICO_BANDS, SCHEMAS, TABLES
from credere.sources.store import TableStore
from credere.sources.tables import read_table
from tests.compare import normalised


def rows(df):
    return normalised([tuple(r) for r in df.collect()])


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


# ---------------------------------------------------------------- appending and retention

def test_append_adds_files_and_leaves_the_others(spark, store, tmp_path):
    outside = str(tmp_path / "outside.parquet")
    spark.range(5).write.parquet(outside)
    store.adopt("t", outside)
    first = store.append("t", spark.range(5, 7))
    assert store.append("t", spark.range(7, 9)) != first
    assert sorted(r[0] for r in store.read("t").collect()) == list(range(9))
    assert store.folders(store.current_version("t"))[:2] == [outside, first]
    assert [store.read_version(v).count() for v in store.versions("t")] == [5, 7, 9]


def test_expiry_keeps_the_newest_versions_and_what_they_share(spark, store, tmp_path):
    outside = str(tmp_path / "outside.parquet")
    spark.range(5).write.parquet(outside)
    store.adopt("t", outside)
    for i in range(3):
        store.append("t", spark.range(i, i + 1))
    store.replace("t", spark.range(100))
    kept = [rows(store.read_version(v)) for v in store.versions("t")[-2:]]
    assert len(store.expire("t", 2)) == 3
    assert [rows(store.read_version(v)) for v in store.versions("t")] == kept
    assert store.expire("t", 2) == []
    gone = store.expire("t", 1)
    assert outside not in gone and len(gone) == 4 and spark.read.parquet(outside).count() == 5
    with pytest.raises(ValueError):
        store.expire("t", 0)


def test_folders_of_other_runs_are_named_but_not_deleted(spark, store):
    for i in range(3):
        store.replace("t", spark.range(i))
    later = TableStore(spark, store.root)
    assert later.expire("t", 1) == [] and later.unneeded("t", 1) == store.versions("t")[:2]


def test_months_expire_but_the_newest(spark, store, odd):
    snapshots = read_table(spark, odd, "account_snapshots")
    found = refresh.expire_table_versions_into(spark, odd, store, keep=3).sort("version").collect()
    sizes = dict(map(tuple, snapshots.groupBy("snapshot_date").count().collect()))
    assert [(r.version, r.snapshot_date, r.row_count, r.kept) for r in found] == [
        (i, date, sizes[date], i > len(sizes) - 3) for i, date in enumerate(sorted(sizes), 1)]
    assert [store.read_version(v).count() for v in store.versions("account_snapshots")] == [r.row_count for r in found if r.kept]
    assert rows(store.read("account_snapshots", SCHEMAS["account_snapshots"])) == rows(latest_snapshot(snapshots))


def test_appended_rows_take_defaults_and_old_ones_stay(spark, store, odd):
    cut = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    feed = read_table(spark, odd, "card_transactions")
    found = generation.append_rows_into(spark, odd, store, cut)
    old = feed.where(F.col("ingested_at") < F.lit(cut))
    new = feed.exceptAll(old).withColumns({"fraud_flag": F.lit(False), "ingested_at": F.lit(None).cast("timestamp")})
    assert rows(found) == rows(old.unionAll(new)) and new.count() > 0


def test_generators_append_without_copying(spark, store, sf0001):
    generation.build_portfolio_into(spark, sf0001, store, n=20)
    for name in TABLES:
        folders = store.folders(store.current_version(name))
        assert len(folders) == 2 and folders[0].startswith(sf0001)
        assert store.read(name, SCHEMAS[name]).count() > read_table(spark, sf0001, name).count()


# ---------------------------------------------------------------- refreshing

@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_refreshed_portfolio_is_consistent_and_complete(spark, store, folder, request):
    root = request.getfixturevalue(folder)
    found = {r.table_name: r for r in refresh.refresh_portfolio_into(spark, root, store).collect()}
    stored = {name: store.read(name, SCHEMAS[name]) for name in TABLES}
    for name, r in found.items():
        assert r.read_rows == read_table(spark, root, name).count() == r.rejected_rows + r.superseded_rows + r.stored_rows
        assert r.stored_rows == stored[name].count() and r.rejected_rows == loads.quarantined_rows(store, name).count()
    for check in (quality.check_primary_keys, quality.check_foreign_keys, quality.check_not_null, quality.check_domains):
        facts = check(stored).where(F.col("table_name").isin(list(found)))
        assert facts.agg(F.sum("violations")).first()[0] == 0
    assert found["applications"].decided_rows > 0 and found["account_snapshots"].superseded_rows > 0
    report = store.read("expected_loss").withColumn("file", F.input_file_name()).collect()
    in_order = [r.expected_loss for r in sorted(report, key=lambda r: r.file) if r.expected_loss is not None]
    assert in_order == sorted(in_order, reverse=True) and in_order


def test_rejection_cascades_to_children(spark, store, tmp_path, sf0001):
    for name in TABLES:
        df = read_table(spark, sf0001, name)
        if name == "applicants":
            df = df.withColumn("state", F.when(F.col("applicant_id") == df.first()[0], "x" * 60).otherwise(F.col("state")))
            fallen = df.where(F.length("state") > 50).first()[0]
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    refresh.refresh_portfolio_into(spark, str(tmp_path), store)
    accounts = [r[0] for r in read_table(spark, sf0001, "accounts").where(F.col("applicant_id") == fallen).select("account_id").collect()]
    for name, key, values in [("applications", "applicant_id", [fallen]), ("accounts", "applicant_id", [fallen]),
                              ("account_snapshots", "account_id", accounts), ("card_transactions", "account_id", accounts)]:
        assert store.read(name).where(F.col(key).isin(values)).isEmpty()
        lost = loads.quarantined_rows(store, name).where(F.col(key).isin(values))
        assert lost.count() == read_table(spark, sf0001, name).where(F.col(key).isin(values)).count()


# ---------------------------------------------------------------- losses

def portfolio(spark, balances):
    """One applicant and account for each balance; scores alternate between two bands."""
    day = dt.date(2025, 1, 1)
    bands = spark.createDataFrame([(1, 300, 599, "High Risk"), (2, 600, 850, "Near Prime")], FICO_BANDS)
    apps = [(i, i, day, None, 500 if i % 2 else 700, None, None, None, None) for i in range(len(balances))]
    apps += [(100 + i, i, dt.date(2024, 1, 1), None, 700 if i % 2 else 500, None, None, None, None) for i in range(len(balances))]
    accounts = [(i, i, day, None, None if b is None else Decimal(b), None) for i, b in enumerate(balances)]
    return spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(apps, APPLICATIONS), bands


def test_loss_levels_agree_with_every_outcome_of_a_few_accounts(spark):
    balances = ["1000.01", "250.50", "90000", "700", "3100", "42.42", "-10", "5000"]
    rates = {"High Risk": "0.30", "Near Prime": "0.12"}
    tables = portfolio(spark, [*balances, None])
    found = portfolio_loss_distribution(*tables, pd_by_tier=rates).sort("level").collect()
    outcomes: Counter[Decimal] = Counter()
    chances = [0.30 if i % 2 else 0.12 for i in range(len(balances))]
    for defaults in product([0, 1], repeat=len(balances)):
        loss = sum((Decimal(b) * Decimal("0.45") for b, d in zip(balances, defaults) if d), Decimal(0))
        outcomes[loss] += float(np.prod([p if d else 1 - p for p, d in zip(chances, defaults)]))
    mean = sum(Decimal(b) * Decimal("0.45") * Decimal(str(p)) for b, p in zip(balances, chances))
    for row in found:
        level = float(row.level)
        slack = (1 - level) / 2
        assert sum(p for x, p in outcomes.items() if x <= row.loss) >= level - slack
        assert sum(p for x, p in outcomes.items() if x < row.loss) <= level + slack
        assert row.expected_loss == mean.quantize(Decimal("0.01"), "ROUND_HALF_UP")
    assert [r.loss for r in found] == sorted(r.loss for r in found)
    moved = (t.repartition(5) for t in tables)
    assert rows(portfolio_loss_distribution(*moved, pd_by_tier=rates)) == normalised([tuple(r) for r in found])


def test_no_exposure_has_no_loss(spark):
    accounts, apps, bands = portfolio(spark, [None, "5"])
    for tables in ((accounts.limit(0), apps, bands), (accounts, apps.limit(0), bands)):
        assert [(r.loss, r.expected_loss) for r in portfolio_loss_distribution(*tables).collect()] == [(0, 0)] * 3


def test_defaults_occur_at_their_rate_in_every_scenario():
    keys, ones = np.arange(20_000) * 7919, np.ones(20_000, np.int64)
    for rate in (0.01, 0.3, 1.0):
        total = np.zeros(500, np.int64)
        for at in range(0, len(keys), 1000):
            add_defaults(total, keys[at : at + 1000], rate, ones[at : at + 1000])
        spread = (len(keys) * rate * (1 - rate)) ** 0.5
        assert abs(total.mean() - len(keys) * rate) <= spread / 4
        assert 0.85 * spread <= total.std() <= 1.15 * spread


def test_latest_application_decides_the_tier(spark):
    accounts, apps, bands = portfolio(spark, ["1", "1"])
    assert rows(risk.latest_banded_application(apps, bands)) == normalised([(0, "Near Prime"), (1, "High Risk")])
