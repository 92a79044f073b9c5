"""Versions of the dimension: what a run reads and moves, what it refuses, and who reads the result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.operators import dimension
from fleetrecon.plans import nightly, reports, versions
from fleetrecon.plans.reconcile import unified_staging
from tests.fixtures import NIGHT, edge_exports, empty_dimension
from tests.test_stream_reconcile import same


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_the_dimension_stays_where_it_is(spark, tmp_path):
    """With more than one bucket, only the night's rows are moved to meet a version."""
    source = dimension.split_quarantine(unified_staging(edge_exports(spark), NIGHT))
    first = dimension.upsert(empty_dimension(spark), source, dt.datetime(2026, 11, 4, 3))
    path = str(tmp_path / "it's version 1")
    assert same(versions.write_bucketed(first, path, dimension.KEY, 3), first)
    version = versions.read_bucketed(spark, path, dimension.KEY, 3)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = versions.write_table(dimension.new_keys(version, source, 3), str(tmp_path / "keys"))
        after = dimension.upsert(version, source, dt.datetime(2026, 11, 5, 3), keys, 3)
        plan = after._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plan[plan.index("FullOuter"):].splitlines()
    scan = next(i for i, line in enumerate(lines) if "Bucketed: true" in line)
    assert not any("Exchange" in line for line in lines[:scan])
    assert after.count() == first.count() == 4
    assert not spark.catalog.listTables()


def test_repeated_serials_are_reported_and_not_updated(spark, tables, tmp_path):
    dim = jobs.read_table(spark, tables, "endpoint_dim")
    row = dim.orderBy("ssot_device_key").limit(1)
    serial = row.first().ssot_serial_number
    again = row.withColumns({"ssot_device_key": F.lit(10**9), "ssot_hostname": F.lit(None).cast("string")})
    broken = dim.union(again)
    faults = {(r.ssot_device_key, r.rule) for r in dimension.table_faults(broken).collect()}
    assert faults == {(row.first().ssot_device_key, "repeated_ssot_serial_number"),
                      (10**9, "repeated_ssot_serial_number"), (10**9, "null_ssot_hostname")}
    with pytest.raises(dimension.InvalidDimension, match=serial):
        nightly.catch_up(broken, jobs.read_exports(spark, tables), str(tmp_path))
    assert nightly.published_dimension(spark, str(tmp_path)) is None


def test_reports_read_what_the_last_run_published(spark, tables, tmp_path):
    root = str(tmp_path / "runs")
    stored = jobs.state_audit(spark, tables, root=root)
    assert same(stored, jobs.state_audit(spark, tables))
    counts = jobs.nightly_refresh(spark, tables, root=root).first()
    now = nightly.published_dimension(spark, root)
    assert now.count() == counts.dimension_rows
    assert same(now, jobs.reconcile_endpoints(spark, tables))
    audit = jobs.state_audit(spark, tables, root=root)
    assert not same(audit, stored) and same(audit, reports.state_audit(now))
    assert jobs.kpi_summary(spark, tables, root=root).first().total_endpoints == counts.dimension_rows


def test_first_deployment_equals_the_nightly_runs_from_nothing(spark, tables, tmp_path):
    root = str(tmp_path / "new")
    loaded = jobs.initial_load(spark, tables, root=root)
    assert same(loaded, nightly.replay_nights(empty_dimension(spark), jobs.read_exports(spark, tables)))
    assert loaded.agg(F.max("ssot_device_key")).first()[0] == loaded.count()
    nights = [r["night"] for r in nightly.published_runs(spark, root)]
    assert len(nights) == 14 and nights == sorted(nights)
    assert spark.read.parquet(f"{root}/tables/dimension").count() == 0


def test_audit_after_a_refresh(spark, tables, tmp_path):
    root = str(tmp_path / "audit")
    rows = jobs.refresh_and_audit(spark, tables, root=root).collect()
    found = {(r.section, r.item): r.n_devices for r in rows}
    dim = nightly.published_dimension(spark, root)
    gaps, total = reports.gap_audit(dim).first(), dim.count()
    assert sum(n for (section, _), n in found.items() if section == "fleet_state") == total
    for item in ("total_reconciled_assets", "missing_hostnames", "unassigned_devices_count"):
        assert found["gaps", item] == gaps[item]
    assert sum(1 for section, _ in found if section == "gaps") == 5
    last = dt.datetime(2026, 11, 15, 3)
    silent = reports.stale_audit(dim, last).groupBy("primary_source").count().collect()
    assert {k: n for (s, k), n in found.items() if s == "silent"} == {r[0]: r[1] for r in silent}
    assert sorted(map(str, jobs.refresh_and_audit(spark, tables, root=root).collect())) == sorted(map(str, rows))


def test_cube_of_an_empty_view(spark):
    cube = reports.kpi_cube(reports.reporting_view(empty_dimension(spark)), ("os_family", "hardware_manufacturer"))
    assert [tuple(r)[:4] for r in cube.collect()] == [("total", None, None, 0)]


def test_a_large_dimension_is_updated_by_many_tasks():
    assert versions.buckets_for(600_000) >= 12


def test_the_first_version_has_one_file_a_bucket(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "BUCKET_ROWS", 20)
    root, coalesce = str(tmp_path / "runs"), "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        jobs.nightly_refresh(spark, tables, root=root)
    finally:
        spark.conf.unset(coalesce)
    run = nightly.published_runs(spark, root)[0]
    files = spark.read.parquet(run["dimension"]).inputFiles()
    assert run["buckets"] > 2 and len(files) <= run["buckets"]
