"""The behaviour queries agree with their reference SQL run in DuckDB."""

import datetime as dt
import math

import duckdb
import pytest

from loglens.plans import behavior
from loglens.plans.behavior_sql import BY_QUERY

ORDERED = {"recent_alerts", "recent_device_events"}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    root = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW behavior_records AS SELECT * FROM read_parquet('{root}/behavior_records.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference_sql(spark, duck, name):
    root, con = duck
    expected = [tuple(_norm(v) for v in r) for r in con.execute(BY_QUERY[name]).fetchall()]
    got = [tuple(_norm(v) for v in r) for r in getattr(behavior, name)(spark, root).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_key) == sorted(expected, key=_key)
