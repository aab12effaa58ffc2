"""Each job with a DuckDB statement of its result must return the same rows
(as a multiset) over the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from civicflow import jobs
from civicflow.sql import RESULT_SQL
from civicflow.tables import RAW_TABLES
from tests.compare import assert_same_rows, duck_views

FOLDERS = ["sf0.01", "odd"]


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(RESULT_SQL))
def test_job_matches_sql(spark, data_dir, name, folder):
    base = _folder(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    duck_views(con, base, RAW_TABLES)
    expected = con.execute(RESULT_SQL[name]).fetchdf()
    actual = getattr(jobs, name)(spark, base).toPandas()
    assert_same_rows(actual, expected, f"{name}@{folder}")
