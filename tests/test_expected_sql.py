"""Every job with expected-result SQL returns exactly what the SQL returns, on the small tables and
on the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from fleetrecon import jobs
from fleetrecon.jobs_sql import expected_sql
from tests.compare import diff, duckdb_rows, spark_rows

SQL = expected_sql()
WRITES = {"load_staging", "reconcile_endpoints", "export_offline_csv", "baseline_drift",
          "stage_cloud_export", "stage_onprem_export", "offline_match"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, run_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    fn = getattr(jobs, name)
    df = fn(spark, tables, run_dir=run_dir) if name in WRITES else fn(spark, tables)
    cols, expected = duckdb_rows(tables, SQL[name])
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
