"""File sources, schema binding and empty tables, on files written here.  File contents are
made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from fleetrecon.operators.staging import conform_to_schema
from fleetrecon.plans import reports, versions
from fleetrecon.spec import DIMENSION_SCHEMA

HEADER = ("Name,Primary User(s),Currently Logged on User,Client Activity,Last Online Time,"
          "Operating System,Operating System Build,Resource ID,Serial Number")
BODY = ('"Café, Kiosk €1",a@x.org,,Active,1/1/2026 1:00:00 PM,OS,10.10,123.0,007\r\n'
        'h2,"two\nlines",N/A,,,,, ,  SN2  \r\n')


def test_conform_to_schema(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType()),
                           T.StructField("z", T.StringType())])
    out = conform_to_schema(spark.createDataFrame([("x", "5")], "a string, n string"), schema)
    assert out.columns == ["a", "n", "z"]
    row = conform_to_schema(spark.createDataFrame([("x", "5")], "a string, n string"), schema).first()
    assert (row.a, row.n, row.z) == ("x", 5, None)
    with pytest.raises(ValueError):
        conform_to_schema(spark.createDataFrame([(1,)], "q int"), schema)


def test_init_tables_and_attach(spark, tmp_path):
    paths = versions.init_tables(spark, str(tmp_path / "t"))
    dim = spark.read.parquet(paths["dimension"])
    assert dim.count() == 0 and dim.schema == DIMENSION_SCHEMA
    assert spark.read.parquet(paths["staging_onprem"]).schema["resource_id"].dataType == T.IntegerType()
    view = reports.reporting_view(spark.createDataFrame(
        [(7, "S", "h", None, None, None, None, None, None, None, 1, 1, None, None,
          dt.datetime(2026, 1, 1))], DIMENSION_SCHEMA))
    facts = spark.createDataFrame([(7, "login"), (8, "orphan")], "ssot_device_key long, event string")
    got = {r.event: r.management_state for r in reports.attach_dimension(facts, view).collect()}
    assert got == {"login": "Co-Managed (Both)", "orphan": None}
