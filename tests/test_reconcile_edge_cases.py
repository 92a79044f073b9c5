"""Hand-checked reconciliation of a tiny pair of exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.operators import dimension, merge
from fleetrecon.plans import reports
from fleetrecon.plans.reconcile import Exports, unified_staging, winners
from fleetrecon.spec import CLOUD_TEXT_COLUMNS, FEEDS, ONPREM_TEXT_COLUMNS
from tests.fixtures import NIGHT, edge_exports, empty_dimension, export_df


def _by_serial(df):
    return {r.ssot_serial_number: r for r in df.collect()}


def test_unified_rows_follow_priority_and_text_order(spark):
    u = _by_serial(unified_staging(edge_exports(spark), NIGHT))
    assert sorted(u) == ["AB1", "CD2", "EF3", "GH4", "XY9"]
    # Cloud wins over a newer on-prem row; a NULL cloud user falls to the on-prem user.
    assert (u["AB1"].ssot_hostname, u["AB1"].primary_user_email) == ("c-new", "dom-a")
    assert (u["AB1"].in_sccm, u["AB1"].in_intune) == (1, 1)
    # Ties on recency go to the later line; a space-only user is a value.
    assert (u["CD2"].ssot_hostname, u["CD2"].primary_user_email) == ("c-second", " ")
    # Text order: '9/1/2026' sorts after '10/1/2026'.
    assert u["EF3"].ssot_hostname == "c-sep"
    assert (u["GH4"].ssot_hostname, u["GH4"].in_sccm, u["GH4"].in_intune) == ("p-gh", 1, 0)
    assert u["XY9"].ssot_hostname is None


def test_parsed_order_picks_the_newest_time(spark):
    w = {r.serial_key: r for r in winners(edge_exports(spark), "cloud", NIGHT, by="parsed").collect()}
    assert w["EF3"].device_name == "c-oct"
    assert w["EF3"].recency_time == dt.datetime(2026, 10, 1, 1, 0)


def test_blank_and_missing_serials_are_dropped(spark):
    w = winners(edge_exports(spark), "onprem", NIGHT)
    assert sorted(r.serial_key for r in w.collect()) == ["AB1", "GH4"]


def test_quarantine_and_kpis(spark):
    ex = edge_exports(spark)
    u = unified_staging(ex, NIGHT)
    v = dimension.constraint_violations(u).collect()
    assert [(r.ssot_serial_number, r.rule) for r in v] == [("XY9", "hostname_null")]
    dim = dimension.upsert(empty_dimension(spark), dimension.split_quarantine(u),
                           dt.datetime(2026, 11, 4, 3, 0))
    assert dim.count() == 4
    k = reports.kpis(reports.reporting_view(dim)).first()
    assert k.total_endpoints == 4
    assert k.modern_management_rate == 0.75
    assert k.os_compliance_rate == 0.5
    assert k.unassigned_devices_count == 2
    assert k.last_sync_display == "Last Sync: 2026-11-04 03:00 AM"
    g = reports.gap_audit(dim).first()
    assert g.unassigned_devices_count == 1
    assert str(g.user_association_completeness_rate) == "50.00"


def test_surrogate_keys_follow_serial_order(spark):
    u = dimension.split_quarantine(unified_staging(edge_exports(spark), NIGHT))
    dim = dimension.upsert(empty_dimension(spark), u, dt.datetime(2026, 11, 4, 3, 0))
    keys = {r.ssot_serial_number: r.ssot_device_key for r in dim.collect()}
    assert keys == {"AB1": 1, "CD2": 2, "EF3": 3, "GH4": 4}


def test_upsert_overwrites_with_nulls_and_keeps_untouched(spark):
    ex = edge_exports(spark)
    t1 = dt.datetime(2026, 11, 4, 3, 0)
    first = dimension.upsert(empty_dimension(spark),
                             dimension.split_quarantine(unified_staging(ex, NIGHT)), t1)
    # The device leaves the cloud feed: only the on-prem row remains for AB1.
    onprem_only = {"cloud": winners(ex, "cloud", NIGHT).filter(F.lit(False)),
                   "onprem": winners(ex, "onprem", NIGHT)}
    second = dimension.upsert(first, merge.unify_winners(onprem_only),
                              dt.datetime(2026, 11, 5, 3, 0))
    rows = _by_serial(second)
    assert rows["AB1"].ssot_device_key == 1
    assert (rows["AB1"].in_intune, rows["AB1"].in_sccm) == (0, 1)
    assert rows["AB1"].compliance_status is None
    assert rows["CD2"].modified_date == t1


def test_offline_match_counts(spark):
    from fleetrecon.functions.text import loose_key
    from fleetrecon.operators import staging
    from fleetrecon.spec import FEED_SPECS

    ex = edge_exports(spark)
    for nulls_match, expected in ((False, (3, 3, 6)), (True, (4, 2, 5))):
        sides = {}
        for f in ("cloud", "onprem"):
            key = loose_key("serial_number")
            if nulls_match:
                key = F.coalesce(key, F.lit("NAN"))
            sides[f] = staging.staged_values(ex.of(f), FEED_SPECS[f]).withColumn("match_key", key)
        m = merge.outer_match(sides["cloud"], sides["onprem"])
        counts = {r.match_status: r["count"] for r in m.groupBy("match_status").count().collect()}
        assert (counts.get("Co-Managed", 0), counts.get("SCCM-Only", 0),
                counts.get("Intune-Only", 0)) == expected
        fast = {r.match_status: r.n_rows
                for r in merge.outer_match_counts(sides["cloud"], sides["onprem"]).collect()}
        assert fast == counts

        # One row per key stands for all of its pairs, with the fields of one of them.
        pairs = m.drop("in_sccm", "in_intune").collect()
        by_key = merge.match_by_key(sides["cloud"], sides["onprem"]).collect()
        from_keys = dict.fromkeys(counts, 0)
        for r in by_key:
            from_keys[r.match_status] += max(r.n_sccm, 1) * max(r.n_intune, 1)
            assert any(
                (r.ssot_serial_number, r.ssot_hostname, r.match_status)
                == (x.ssot_serial_number, x.ssot_hostname, x.match_status) for x in pairs
            )
        assert from_keys == counts
        assert len(by_key) == len({(r.ssot_serial_number, r.match_status) for r in pairs})


def test_empty_dimension_reports(spark):
    dim = empty_dimension(spark)
    g = reports.gap_audit(dim).first()
    assert (g.total_reconciled_assets, g.missing_serial_numbers, g.missing_hostnames,
            g.unassigned_devices_count) == (0, 0, 0, 0)
    assert g.user_association_completeness_rate is None
    k = reports.kpis(reports.reporting_view(dim)).first()
    assert (k.total_endpoints, k.modern_management_rate, k.os_compliance_rate) == (0, 0.0, 0.0)
    assert k.last_sync_display == "Last Sync: Unknown"
    assert reports.state_audit(dim).count() == 0


def test_stale_audit_counts_midnights(spark):
    from fleetrecon.spec import DIMENSION_SCHEMA

    def row(serial, modified):
        return (1, serial, "h", None, None, None, None, None, None, None, 1, 0, None, None, modified)

    as_of = dt.datetime(2024, 1, 9, 0, 15)
    dim = spark.createDataFrame(
        [row("SEVEN", dt.datetime(2024, 1, 2, 12, 0)), row("EIGHT", dt.datetime(2024, 1, 1, 23, 30))],
        DIMENSION_SCHEMA,
    )
    stale = reports.stale_audit(dim, as_of, 7).collect()
    assert [(r.ssot_serial_number, r.days_since_pipeline_sync, r.primary_source) for r in stale] == [
        ("EIGHT", 8, "SCCM")
    ]


def test_labels_for_both_flags_zero(spark):
    from fleetrecon.spec import DIMENSION_SCHEMA

    dim = spark.createDataFrame(
        [(1, "Z", "h", None, None, None, None, None, None, None, 0, 0, None, None,
          dt.datetime(2020, 1, 1))],
        DIMENSION_SCHEMA,
    )
    assert reports.reporting_view(dim).first().management_state == "Orphaned/Stale"
    assert reports.state_audit(dim).first().management_state == "Orphaned/Error State"
    assert reports.stale_audit(dim, dt.datetime(2021, 1, 1)).first().primary_source == "Co-Managed"


def test_kpis_under_a_filter_and_a_slice(spark):
    ex = edge_exports(spark)
    dim = dimension.upsert(empty_dimension(spark),
                           dimension.split_quarantine(unified_staging(ex, NIGHT)),
                           dt.datetime(2026, 11, 4, 3, 0))
    view = reports.reporting_view(dim)
    only_cloud = reports.kpis(view, where=F.col("in_sccm") == 0).first()
    assert (only_cloud.total_endpoints, only_cloud.modern_management_rate) == (2, 1.0)
    by_state = {r.management_state: r.total_endpoints
                for r in reports.kpis(view, by=["management_state"]).collect()}
    assert by_state == {"Co-Managed (Both)": 1, "Intune-Only (Cloud)": 2, "SCCM-Only (Legacy)": 1}


def test_sorted_match_output(spark):
    from fleetrecon.functions.text import loose_key
    from fleetrecon.operators import staging
    from fleetrecon.spec import FEED_SPECS

    ex = edge_exports(spark)
    sides = {f: staging.staged_values(ex.of(f), FEED_SPECS[f]).withColumn(
        "match_key", loose_key("serial_number")) for f in ("cloud", "onprem")}
    keys = [r.ssot_serial_number for r in
            merge.outer_match(sides["cloud"], sides["onprem"], sort=True).collect()]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or ""))


def _shared_serial(spark, n_cloud: int, n_onprem: int) -> Exports:
    """Exports made up for the test: all rows have the same serial, and the first cloud row has no host."""
    def rows(host, hosts):
        return [{"row": i, "serial_number": "NONE SET", host: h} for i, h in enumerate(hosts)]

    cloud = rows("device_name", [None, *(f"cloud{i}" for i in range(1, n_cloud))])
    onprem = rows("name", [f"onprem{i}" for i in range(n_onprem)])
    return Exports(export_df(spark, cloud, CLOUD_TEXT_COLUMNS), export_df(spark, onprem, ONPREM_TEXT_COLUMNS))


def test_pairs_of_a_shared_serial_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(merge, "BAND_ROWS", 16)
    monkeypatch.setattr(merge, "ROWS_IN_TASK", 1_000)
    ex = _shared_serial(spark, 150, 100)
    match = merge.outer_match(ex.cloud, ex.onprem, key="serial_number")
    in_task = [r["count"] for r in match.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(in_task) == 150 * 100 and max(in_task) < sum(in_task) / 2
    per_host = {r.ssot_hostname: r["count"] for r in match.groupBy("ssot_hostname").count().collect()}
    # A cloud row meets every on-premises row once, and the one without a host takes the other's.
    assert sorted(per_host.values()) == [1] * 100 + [100] * 149


def test_match_table_takes_little_space(spark, tmp_path):
    ex, tables = _shared_serial(spark, 300, 200), str(tmp_path / "tables")
    for feed in FEEDS:
        ex.of(feed).write.parquet(f"{tables}/{feed}_export.parquet")
    for job, folder in ((jobs.export_offline_csv, tmp_path / "csv"), (jobs.offline_match, tmp_path / "match")):
        assert job(spark, tables, run_dir=str(folder)).count() == 300 * 200
        written = sum(f.stat().st_size for f in (folder / "unified_endpoints").iterdir())
        assert written < 300 * 200 * 10  # a line has about 60 characters
