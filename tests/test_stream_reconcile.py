"""The streaming reconcile gives the replay's dimension whatever lands first and wherever it stops."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.plans import versions
from fleetrecon.spec import FEEDS
from fleetrecon.streaming import reconcile_stream as stream


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_night_lands_last_and_the_log_write_stops(spark, data_dir, tmp_path, monkeypatch):
    tables = os.path.join(data_dir, "sf0.001")
    exports, dim = jobs.read_exports(spark, tables), jobs.read_table(spark, tables, "endpoint_dim")
    nights = exports.night_list()[:3]
    recent = F.col("snapshot_date").isin(nights)
    folders = {f: str(tmp_path / f) for f in FEEDS}
    state = str(tmp_path / "state")

    def land(condition):
        for f in FEEDS:
            exports.of(f).filter(recent & condition).coalesce(1).write.mode("append").parquet(folders[f])

    first = F.col("snapshot_date") == F.lit(nights[0])
    land(~first)
    stream.receive(spark, folders, state)
    write_log = versions.write_json_log

    def stop_while_logging(spark, path, record):
        if "/applied/" in path:
            raise KeyboardInterrupt
        write_log(spark, path, record)

    monkeypatch.setattr(versions, "write_json_log", stop_while_logging)
    with pytest.raises(KeyboardInterrupt):
        stream.apply_nights(spark, dim, state)
    monkeypatch.setattr(versions, "write_json_log", write_log)
    assert same(stream.apply_nights(spark, dim, state),
                replay(dim, exports, recent & ~first))

    land(first)
    final = stream.stream_reconcile(spark, folders, dim, state)
    assert same(final, replay(dim, exports, recent))


def replay(dim, exports, condition):
    from fleetrecon.plans import nightly
    from fleetrecon.plans.reconcile import Exports

    some = Exports(exports.cloud.filter(condition), exports.onprem.filter(condition))
    return nightly.replay_nights(dim, some)


def test_latest_rows_whatever_lands_when(spark, data_dir, tmp_path, monkeypatch):
    """Files land in any order, one twice, and a batch stops before its record; no exported row is read
    again after its batch."""
    tables = os.path.join(data_dir, "sf0.001")
    exports, folders, state = jobs.read_exports(spark, tables), {f: str(tmp_path / f) for f in FEEDS}, str(tmp_path / "s")
    nights = exports.night_list()[-3:]

    def land(night):
        for f in FEEDS:
            rows = exports.of(f).filter(F.col("snapshot_date") == F.lit(night))
            rows.repartition(2).write.mode("append").parquet(folders[f])

    land(nights[2])
    write_log = versions.write_json_log
    monkeypatch.setattr(versions, "write_json_log", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        stream.receive(spark, folders, state)
    monkeypatch.setattr(versions, "write_json_log", write_log)
    stream.receive(spark, folders, state, files_per_batch=1)
    for night in (nights[0], nights[2], nights[1]):
        land(night)
        found = stream.latest_per_serial(spark, folders, state)
    assert all(f"{state}/latest/" in path for path in found.inputFiles())
    wanted = jobs.stream_latest_per_serial(spark, tables).filter(F.col("snapshot_date").isin(nights))
    assert wanted.count() > 0 and same(found, wanted)


def test_nothing_has_landed(spark, data_dir, tmp_path):
    exports = jobs.read_exports(spark, os.path.join(data_dir, "sf0.001"))
    folders = {f: str(tmp_path / f) for f in FEEDS}
    for f in FEEDS:
        exports.of(f).limit(0).write.parquet(folders[f])
    assert stream.latest_per_serial(spark, folders, str(tmp_path / "s")).count() == 0
