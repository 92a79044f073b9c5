"""All-nights plans against the night-by-night job, and the nightly job's counts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.plans import history, reports


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_set_based_replay_equals_nightly_loop(spark, data_dir, tmp_path, folder):
    tables = os.path.join(data_dir, folder)
    a = jobs.replay_snapshots(spark, tables, root=str(tmp_path / "set"))
    b = jobs.replay_nightly_loop(spark, tables, root=str(tmp_path / "loop"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    dim = jobs.read_table(spark, tables, "endpoint_dim")
    # Keys assigned before never change, and serials only grow.
    kept = dim.select("ssot_serial_number", "ssot_device_key").exceptAll(
        a.select("ssot_serial_number", "ssot_device_key"))
    assert kept.count() == 0
    assert a.select("ssot_device_key").distinct().count() == a.count()


def test_all_nights_unified_equals_each_night(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    ex = jobs.read_exports(spark, tables)
    u_all = history.unified_all(ex)
    for night in ex.night_list()[-3:]:
        one = jobs.unified_staging(spark, tables, night=night)
        part = u_all.filter(F.col("snapshot_date") == F.lit(night)).drop("snapshot_date")
        assert part.exceptAll(one).count() == 0 and one.exceptAll(part).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_kpi_trend_equals_the_measures_of_every_version(spark, data_dir, run_dir, folder):
    tables = os.path.join(data_dir, folder)
    jobs.replay_snapshots(spark, tables, root=run_dir)
    versions = spark.read.parquet(f"{run_dir}/dimension")
    view = reports.reporting_view(versions, keep_stored=("snapshot_date",))
    want = reports.kpis(view, by=["stored_snapshot_date"]).drop("last_sync_display")
    got = jobs.kpi_trend(spark, tables)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_nightly_refresh_counts(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    r = jobs.nightly_refresh(spark, tables, root=str(tmp_path / "n")).first()
    unified = jobs.unified_staging(spark, tables)
    assert r.unified == unified.count()
    assert r.cloud_keys + r.onprem_keys >= r.unified
    assert r.updated + r.inserted + r.untouched == r.dimension_rows
    assert r.quarantined == jobs.constraint_violations(spark, tables).select(
        "ssot_serial_number").distinct().count()
    dim_rows = jobs.read_table(spark, tables, "endpoint_dim").count()
    assert r.dimension_rows == dim_rows + r.inserted


def test_load_staging_skips_an_absent_feed(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    ex = jobs.read_exports(spark, tables)
    onprem_nights = {r[0] for r in ex.onprem.select("snapshot_date").distinct().collect()}
    gaps = [n for n in ex.night_list() if n not in onprem_nights]
    assert gaps, "the on-prem feed has a missing night"
    night = gaps[0]
    rep = {r.feed: r for r in jobs.load_staging(
        spark, tables, night=night, run_dir=str(tmp_path / "s")).collect()}
    assert rep["onprem"].status == "skipped" and rep["onprem"].rows_loaded == 0
    assert rep["cloud"].status == "loaded"
    assert rep["cloud"].rows_loaded == ex.cloud.filter(F.col("snapshot_date") == night).count()
    # The skipped feed's staging is its previous night's.
    kept = spark.read.parquet(str(tmp_path / "s" / "staging" / "onprem"))
    prev = max(n for n in onprem_nights if n < night)
    assert kept.count() == ex.onprem.filter(F.col("snapshot_date") == prev).count()


def test_versions_are_new_folders(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    run = str(tmp_path / "v")
    jobs.reconcile_endpoints(spark, tables, run_dir=run)
    assert os.path.exists(os.path.join(run, "dimension", "_SUCCESS"))
    with pytest.raises(Exception):
        jobs.reconcile_endpoints(spark, tables, run_dir=run)
