"""Row-set comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from credere.sources.schema import TABLES


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("d", str(value.normalize()) if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, float):
        return ("f", round(value, 6) if math.isfinite(value) else value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, int):
        return ("d", str(Decimal(value)))
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, root: str, sql: str, float_tol: float = 1e-6) -> None:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs SQL {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, tuple) and isinstance(ve, tuple) and va[:1] == ("f",) and ve[:1] == ("f",):
                assert abs(va[1] - ve[1]) <= float_tol * max(1.0, abs(ve[1])), (ra, re_)
            else:
                assert va == ve, (ra, re_)
