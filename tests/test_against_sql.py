"""Every query with check SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import duck, rows_equal
from ledgerlens.plans import queries as q
from ledgerlens.plans.check_sql import CHECKS

# Queries checked on every data folder; the prepared-input queries are
# checked in their own tests.
NAMES = sorted(n for n in CHECKS if hasattr(q, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, con, name):
    expected = con.execute(CHECKS[name]).fetchall()
    df = getattr(q, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    ok, only_spark, only_duck = rows_equal(got, expected)
    assert ok, f"{name}: spark-only {only_spark[:3]} duckdb-only {only_duck[:3]}"
