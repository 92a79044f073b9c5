"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import os

import pytest

from fleetrecon import jobs
from fleetrecon.jobs_sql import NIGHT, TOKENS, parsed, skey, tok
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_distinct_devices_within_five_percent(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.feed, r.snapshot_date): r.approx_keys
           for r in jobs.approx_distinct_devices(spark, tables).collect()}
    sql = " union all ".join(
        f"select '{f}', snapshot_date, count(distinct {skey(tok('serial_number'))}) "
        f"from {f}_export group by snapshot_date" for f in ("cloud", "onprem")
    )
    _, exact = duckdb_rows(tables, sql)
    assert len(got) == len(exact)
    for feed, night, n in exact:
        assert abs(got[(feed, night)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_top_models_within_bounds(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    k = 20
    got = {r.model: r.approx_rows for r in jobs.approx_top_models(spark, tables, k).collect()}
    _, exact = duckdb_rows(
        tables,
        f"select {tok('model')} m, count(*) from cloud_export where {tok('model')} is not null "
        "group by 1 order by 2 desc",
    )
    exact = sorted(exact, key=lambda r: -r[1])
    n = sum(c for _, c in exact)
    counts = dict(exact)
    kth = exact[min(k, len(exact)) - 1][1] if exact else 0
    assert len(got) == min(k, len(exact))
    for m, a in got.items():
        assert abs(a - counts[m]) <= 0.001 * n
        assert counts[m] >= kth - 0.002 * n
    for m, c in exact:
        if c > kth + 0.002 * n:
            assert m in got


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_checkin_quantiles_rank_error(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {(r.feed, r.snapshot_date): r for r in jobs.approx_checkin_quantiles(spark, tables).collect()}
    for feed, rec in (("cloud", "last_check_in"), ("onprem", "last_online_time")):
        _, vals = duckdb_rows(
            tables,
            f"select snapshot_date, epoch((snapshot_date + interval 1 day) - {parsed(rec)}) / 3600.0 "
            f"from {feed}_export",
        )
        by_night: dict = {}
        for night, age in vals:
            by_night.setdefault(night, [])
            if age is not None:
                by_night[night].append(age)
        for night, ages in by_night.items():
            r = got[(feed, night)]
            assert r.n_parsed == len(ages)
            if not ages:
                assert r.p50_hours is None and r.p95_hours is None
                continue
            ages.sort()
            for q, v in ((0.5, r.p50_hours), (0.95, r.p95_hours)):
                lo = sum(1 for a in ages if a < v - 1e-9)
                hi = sum(1 for a in ages if a <= v + 1e-9)
                target = q * len(ages)
                assert lo - 0.01 * len(ages) - 1 <= target <= hi + 0.01 * len(ages) + 1
