"""Matches without serials, measured on the rows whose serials tell the truth."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetrecon import jobs
from fleetrecon.functions.text import serial_key


def test_matches_agree_with_usable_serials(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    ex, found = jobs.read_exports(spark, tables), jobs.match_without_serials(spark, tables).cache()
    shared = jobs.placeholder_serials(spark, tables)
    sides = {}
    for feed in ("cloud", "onprem"):
        rows = ex.of(feed).select(
            "snapshot_date", F.col("source_file").alias(f"{feed}_source_file"),
            F.col("row_in_file").alias(f"{feed}_row_in_file"), serial_key("serial_number").alias("serial_key"),
        ).distinct().dropna()
        sides[feed] = rows.join(shared, "serial_key", "left_anti").withColumnRenamed("serial_key", feed)
    both = found.join(sides["cloud"].drop("snapshot_date"), ["cloud_source_file", "cloud_row_in_file"]).join(
        sides["onprem"].drop("snapshot_date"), ["onprem_source_file", "onprem_row_in_file"])
    right, n = both.filter("cloud = onprem").count(), both.count()
    in_both = sides["cloud"].join(
        sides["onprem"].select("snapshot_date", F.col("onprem").alias("cloud")), ["snapshot_date", "cloud"], "left_semi")
    assert right / n > 0.97 and right / in_both.count() > 0.95
    assert found.count() == found.select("cloud_source_file", "cloud_row_in_file").distinct().count()


def test_serials_have_no_influence(spark, data_dir):
    from fleetrecon.plans import inventory
    from fleetrecon.plans.reconcile import Exports

    ex = jobs.read_exports(spark, os.path.join(data_dir, "odd"))
    other = Exports(*(ex.of(f).withColumn("serial_number", F.lit("X")) for f in ("cloud", "onprem")))
    found = inventory.match_without_serials(ex)
    assert found.count() > 0 and found.exceptAll(inventory.match_without_serials(other)).count() == 0
