"""Each query with reference SQL returns the same rows in Spark as the SQL does in DuckDB."""

import pytest

from credere.plans import loads, reports
from credere.sql_reference import reference_sql
from tests.compare import assert_same_rows

SQL = reference_sql()


def job(name):
    for module in (reports, loads):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sf001(spark, sf001, name):
    assert_same_rows(job(name)(spark, sf001), sf001, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_odd_rows(spark, odd, name):
    assert_same_rows(job(name)(spark, odd), odd, SQL[name])
