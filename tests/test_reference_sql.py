"""Every job with an exact definition equals its independent DuckDB formulation."""

from __future__ import annotations

import os

import pytest

from tests.rows import duckdb_rows, normalise, same_rows
from touchline import jobs
from touchline.catalog import REFERENCE_SQL

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    df = getattr(jobs, name)(spark, path)
    cols, expected = duckdb_rows(path, REFERENCE_SQL[name])
    assert df.columns == cols
    got = df.collect()
    if not same_rows(got, expected):
        a, b = normalise(got), normalise(expected)
        only_spark = [r for r in a if r not in b][:3]
        only_sql = [r for r in b if r not in a][:3]
        pytest.fail(f"{name}: {len(a)} vs {len(b)} rows; only in job {only_spark}; only in SQL {only_sql}")
