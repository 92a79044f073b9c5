"""Small export tables built in the tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetrecon.spec import CLOUD_TEXT_COLUMNS, ONPREM_TEXT_COLUMNS

NIGHT = dt.date(2026, 11, 3)
LANDED = dt.datetime(2026, 11, 4, 2, 0)
PLACEHOLDER = "unassigned@example.invalid"

EXPORT_PREFIX = "source_file string, row_in_file bigint, snapshot_date date, landed_at timestamp_ntz"


def export_df(spark: SparkSession, rows: list[dict], columns, night=NIGHT, file="f.csv",
              landed=LANDED) -> DataFrame:
    schema = EXPORT_PREFIX + "".join(f", {c} string" for c in columns)
    data = [
        (r.get("source_file", file), r["row"], r.get("night", night), r.get("landed", landed),
         *[r.get(c) for c in columns])
        for r in rows
    ]
    return spark.createDataFrame(data, schema)


def cloud_rows() -> list[dict]:
    """Cloud export lines: (row, serial, host, recency, user, compliance)."""
    spec = [
        (1, " ab1 ", "c-old", "2026-01-01", "a@example.org", "Noncompliant"),
        (2, "AB1", "c-new", "2026-02-01", None, "Compliant"),
        (3, "AB1", "c-undated", None, "z@example.org", "Compliant"),
        (4, "CD2", "c-first", None, " ", None),
        (5, "CD2", "c-second", None, " ", None),
        (6, None, "c-nokey", "2026-01-01", None, None),
        (7, "EF3", "c-sep", "9/1/2026 1:00:00 AM", PLACEHOLDER, "compliant"),
        (8, "EF3", "c-oct", "10/1/2026 1:00:00 AM", PLACEHOLDER, "compliant"),
        (9, "XY9", None, "2026-01-01", None, None),
    ]
    return [
        {"row": r, "serial_number": s, "device_name": h, "last_check_in": t,
         "primary_user_email": u, "compliance": c}
        for r, s, h, t, u, c in spec
    ]


def onprem_rows() -> list[dict]:
    spec = [
        (1, "ab1", "p-ab", "2026-03-01", "dom-a"),
        (2, "GH4", "p-gh", None, None),
        (3, None, "p-nokey", None, None),
        (4, "  ", "p-blank", None, None),
    ]
    return [
        {"row": r, "serial_number": s, "name": h, "last_online_time": t, "primary_users": u}
        for r, s, h, t, u in spec
    ]


def edge_exports(spark: SparkSession):
    from fleetrecon.plans.reconcile import Exports

    return Exports(
        export_df(spark, cloud_rows(), CLOUD_TEXT_COLUMNS),
        export_df(spark, onprem_rows(), ONPREM_TEXT_COLUMNS),
    )


def empty_dimension(spark: SparkSession) -> DataFrame:
    from fleetrecon.spec import DIMENSION_SCHEMA

    return spark.createDataFrame([], DIMENSION_SCHEMA)
