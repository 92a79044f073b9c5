"""Physical plans stay JVM-side and never gather a key or a table into one task."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleetrecon import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["latest_per_serial", "unified_staging", "upsert_dimension", "duplicate_ranking",
     "offline_match", "serial_variants", "placeholder_serials", "fleet_state_history",
     "kpi_summary", "parse_exports", "stage_landing_exports"],
)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_winner_is_an_aggregate_not_a_window(spark, data_dir):
    plan = _plan(jobs.latest_per_serial(spark, os.path.join(data_dir, "sf0.001")))
    assert "Window" not in plan
    assert "max_by" in plan


def test_filters_reach_the_scan(spark, data_dir):
    from fleetrecon.operators.staging import stage_export
    from fleetrecon.spec import CLOUD_FEED

    ex = jobs.read_exports(spark, os.path.join(data_dir, "sf0.001"))
    night = ex.latest_night()
    df = stage_export(ex.cloud, CLOUD_FEED, night, dt.datetime(2026, 1, 1))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan
