"""Pseudonyms, and the first records of landing files.  All rows and files are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.functions.text import host_key, null_tokens, serial_key, user_key
from fleetrecon.sources.landing import sample_records
from tests.test_published_runs import landing


def test_pseudonyms_stand_for_one_original_each(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    ex = jobs.read_exports(spark, tables)
    shared = jobs.share_safe_exports(spark, tables, b"made-up secret").cache()
    assert "made-up secret" not in shared._jdf.queryExecution().toString()
    lines = [ex.of(f).select(F.lit(f).alias("feed"), "source_file", "row_in_file").distinct() for f in ("cloud", "onprem")]
    assert shared.count() == lines[0].union(lines[1]).count()
    for feed, host, user in (("cloud", "device_name", "primary_user_email"), ("onprem", "name", "primary_users")):
        originals = ex.of(feed).dropDuplicates(["source_file", "row_in_file"]).select(
            F.lit(feed).alias("feed"), "source_file", "row_in_file", serial_key("serial_number").alias("serial"),
            host_key(null_tokens(host)).alias("host"), user_key(null_tokens(user)).alias("user"),
        )
        both = shared.join(originals, ["feed", "source_file", "row_in_file"])
        for kind in ("serial", "host", "user"):
            pairs = both.select(F.when(F.col(kind) != "", F.col(kind)), f"{kind}_pseudonym").distinct().collect()
            assert len(pairs) > 5 and len({p[0] for p in pairs}) == len({p[1] for p in pairs}) == len(pairs)
            assert all((a is None) == (b is None) for a, b in pairs)
    again = jobs.share_safe_exports(spark, tables, b"made-up secret")
    assert shared.exceptAll(again).count() == 0
    other = jobs.share_safe_exports(spark, tables).select("serial_pseudonym").dropna()
    assert other.join(shared, "serial_pseudonym").count() == 0


def test_users_are_told_from_their_domains(spark):
    rows = [("CAMPUS\\Ann.Lee@x.org, CAMPUS\\bob", "ann.lee"), ("a\\b\\c", "b\\c"), (" Zoe ", "zoe"), ("@x", "")]
    df = spark.createDataFrame(rows, "user string, wanted string")
    assert df.filter(user_key("user") != F.col("wanted")).count() == 0


def test_first_records_under_their_own_header(spark):
    files = landing(
        spark, ("a.csv", b'Name,Name,Note\n1,2,"x, ""y"""\r\n\nN/A,,3,4\n5\n6,7,8\n'), ("only_header.csv", b"A,B\r\n"),
        ("empty.csv", b""), ("bad.csv", b"A\n\x81\n"), ("book.xlsx", b"A\n1\n"),
    )
    got = {(r.path, r.record_no): (r.column_names, r["values"]) for r in sample_records(files, 3).collect()}
    names = ["Name", "Name", "Note"]
    assert got == {
        ("/in/a.csv", 1): (names, ["1", "2", 'x, "y"']), ("/in/a.csv", 2): (names, [None, None, "3"]),
        ("/in/a.csv", 3): (names, ["5", None, None]), ("/in/only_header.csv", 0): (["A", "B"], [None, None]),
    }


def test_ids_with_a_line_feed_are_no_integers(spark, tmp_path):
    from fleetrecon.plans.quality import resource_id_audit

    df = spark.createDataFrame([("123\n",), ("123",), ("1.0\n",), ("1.0",)], "resource_id string")
    assert {r.category: r.n_rows for r in resource_id_audit(df).collect()} == {
        "other": 2, "integer": 1, "integer_dot_zero": 1}
