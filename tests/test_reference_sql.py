"""Spark jobs over the test tables against DuckDB running the reference SQL."""

from __future__ import annotations

import math

import duckdb
import pytest

from logtally.plans import reference_sql, table_jobs

TABLES = ("log_lines", "log_files", "file_dates", "report_params", "count_runs", "count_lines")
NAMES = sorted(name.lower() for name in dir(reference_sql) if name.isupper() and not name.startswith("_"))


def _normal(row):
    return tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in row)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, duck, name):
    expected = [_normal(r) for r in duck.execute(getattr(reference_sql, name.upper())).fetchall()]
    got = [_normal(tuple(r)) for r in getattr(table_jobs, name)(spark, folder).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
