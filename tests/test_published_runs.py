"""Runs that build on each other, the dimension over time, and the landing folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.plans import nightly
from fleetrecon.plans.reconcile import Exports
from fleetrecon.sources.landing import parse_exports, stage_landing_exports
from tests.test_stream_reconcile import same

LANDING = "path string, modified_at timestamp_ntz, size_bytes long, content binary"
NIGHT_6, NIGHT_7 = dt.date(2026, 11, 6), dt.date(2026, 11, 7)


def test_each_run_reads_what_the_last_one_published(spark, data_dir, run_dir):
    """On 7 November the on-premises export is missing, so its staging stays as it was."""
    tables = os.path.join(data_dir, "sf0.001")
    exports, dim = jobs.read_exports(spark, tables), jobs.read_table(spark, tables, "endpoint_dim")

    def until(*nights):
        keep = F.col("snapshot_date").isin(*nights)
        return Exports(exports.cloud.filter(keep), exports.onprem.filter(keep))

    nightly.catch_up(dim, until(NIGHT_6), run_dir)
    first, second = nightly.catch_up(dim, until(NIGHT_6, NIGHT_7), run_dir).orderBy("snapshot_date").collect()
    assert first.onprem_loaded_at == second.onprem_loaded_at == dt.datetime(2026, 11, 7, 3)
    assert second.cloud_loaded_at == dt.datetime(2026, 11, 8, 3)
    assert second.updated + second.untouched == first.dimension_rows
    now = nightly.published_dimension(spark, run_dir)
    assert now.count() == second.dimension_rows
    assert same(now, nightly.replay_nights(dim, until(NIGHT_6, NIGHT_7)))


def test_ledger_and_point_in_time_agree_with_the_replay(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    ledger = jobs.dimension_history(spark, tables).drop("version_no")
    ledger = ledger.cache()
    then = jobs.dimension_as_of(spark, tables, NIGHT_7)
    columns = [c for c in then.columns if c not in ("last_seen_date", "modified_date")]
    valid = F.coalesce(F.col("valid_from") <= F.lit(NIGHT_7), F.lit(True)) & F.coalesce(
        F.col("valid_to") > F.lit(NIGHT_7), F.lit(True))
    assert same(ledger.filter(valid).select(columns), then.select(columns))
    replayed = jobs.replay_snapshots(spark, tables)
    assert same(jobs.dimension_as_of(spark, tables, dt.date(2026, 11, 14)), replayed)
    last = replayed.select(columns)
    assert same(ledger.filter("is_current").select(columns), last)
    stored = jobs.read_table(spark, tables, "endpoint_dim")
    assert same(jobs.dimension_as_of(spark, tables, dt.date(2026, 10, 1)), stored.select(then.columns))


def landing(spark, *files):
    """Export files made up for the test."""
    at = dt.datetime(2026, 11, 14, 22)
    rows = [(f"/in/{n}", at, len(c), c) for n, c in files]
    return spark.createDataFrame([(n, t, s, bytearray(c)) for n, t, s, c in rows], LANDING)


def test_stray_quotes_are_text(spark):
    text = 'Device name,Serial number,Model\r\nA,S1,Monitor 24" wide\r\nB,S2,"say ""hi"", then" more\r\n\r\nC,S3,\n'
    cells = parse_exports(landing(spark, ("a.csv", text.encode()))).filter("column_name = 'Model'")
    assert {r.record_no: r.value for r in cells.collect()}[1] == 'Monitor 24" wide'
    values = sorted((r.value or "") for r in cells.collect())
    assert values == ["", 'Monitor 24" wide', 'say "hi", then more']
    plan = cells._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_ids_with_a_line_feed_are_not_numbers(spark):
    text = 'Name,Resource ID,Serial Number\nH1,"123\n",S1\nH2,123.0,S2\n'
    staged = stage_landing_exports(landing(spark, ("b.csv", text.encode())))
    assert {r.serial_number: r.resource_id for r in staged.collect()} == {"S1": None, "S2": 123}


def test_landing_folder_becomes_the_dimension_once(spark, data_dir, run_dir):
    tables = os.path.join(data_dir, "sf0.001")
    once = jobs.reconcile_landing_folder(spark, tables, run_dir=run_dir)
    again = jobs.reconcile_landing_folder(spark, tables, run_dir=f"{run_dir}-2", dim=once)
    assert same(once, again)
    stored = jobs.read_table(spark, tables, "endpoint_dim")
    assert once.join(stored, "ssot_device_key").count() == stored.count() < once.count()
    assert spark.read.parquet(f"{run_dir}/file_problems").count() > 0


def test_results_do_not_depend_on_the_sessions_time_zone(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    calls = [jobs.kpi_summary, jobs.approx_checkin_quantiles, jobs.feed_landing_lag]
    utc = [sorted(map(str, f(spark, tables).collect())) for f in calls]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [sorted(map(str, f(spark, tables).collect())) for f in calls] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_late_files_by_hand(spark):
    """Night 1 lands after nights 2 and 3; night 2 lands after night 3 but at night 4's time."""
    day = [dt.date(2026, 1, n) for n in range(5)[1:]]
    at = [dt.datetime(2026, 1, 9, h) for h in (9, 7, 5, 7)]
    rows = [(f"f{i}", 1, d, t) for i, (d, t) in enumerate(zip(day, at, strict=True), 1)]
    cloud = spark.createDataFrame(rows, "source_file string, row_in_file long, snapshot_date date, landed_at timestamp_ntz")
    from fleetrecon.plans.quality import late_files

    got = late_files(Exports(cloud, cloud.limit(0))).collect()
    assert {r.source_file: r.overtaken_by for r in got} == {"f1": 3, "f2": 1}
