"""Machines that reconciliation loses because their serial is blank or shared by many.

The dimension is keyed by the serial.  A machine whose firmware gives none, or a placeholder, has no
row of its own there.  Here such machines are told apart by their host name instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.text import host_key, null_tokens, serial_key, user_key
from fleetrecon.operators import dedup, merge
from fleetrecon.plans import quality
from fleetrecon.plans.reconcile import Exports, rule_columns, staged, unified_staging
from fleetrecon.spec import CLOUD, FEED_SPECS, FEEDS, ONPREM, PLACEHOLDER_USER, UNIFIED_COLUMNS

HOST_COLUMNS = {feed: "device_name" if feed == CLOUD else "name" for feed in FEEDS}


def rows_by_host(exports: Exports, night: dt.date) -> dict[str, DataFrame]:
    """Each feed's staged rows of a night with ``host_key`` and whether the serial is ``usable``: not
    blank, and not shared by many machines."""
    shared = quality.placeholder_serials(exports.cloud).select("serial_key", F.lit(True).alias("_shared"))
    found = {}
    for feed in FEEDS:
        rows = staged(exports, feed, night).withColumns({
            "serial_key": serial_key("serial_number"), "host_key": host_key(HOST_COLUMNS[feed]),
        })
        usable = F.col("serial_key").isNotNull() & F.col("_shared").isNull()
        found[feed] = rows.join(shared, "serial_key", "left").withColumn("usable", usable)
    return found


def full_inventory(exports: Exports, night: dt.date) -> tuple[DataFrame, DataFrame]:
    """All machines of a night, identified by serial or, where it is unusable, by host name; and the
    rows per feed that have neither.

    Host names that a row with a usable serial carries too are left out, as that machine is listed."""
    shared = quality.placeholder_serials(exports.cloud).select(F.col("serial_key").alias("ssot_serial_number"))
    by_serial = unified_staging(exports, night).join(shared, "ssot_serial_number", "left_anti").select(
        F.lit("serial").alias("identified_by"), F.col("ssot_serial_number").alias("machine_id"), *UNIFIED_COLUMNS
    )
    rows = rows_by_host(exports, night)
    named = F.coalesce(F.col("host_key") != "", F.lit(False))
    known = rows[FEEDS[0]].filter("usable").select("host_key")
    for feed in FEEDS[1:]:
        known = known.union(rows[feed].filter("usable").select("host_key"))
    winners = {
        feed: dedup.latest_per_key(
            rows[feed].filter(~F.col("usable") & named), dedup.text_order(FEED_SPECS[feed]), rule_columns(feed),
            key="host_key", count=False,
        ).join(known.distinct(), "host_key", "left_anti")
        for feed in FEEDS
    }
    by_host = merge.unify_winners(winners, key="host_key").select(
        F.lit("hostname").alias("identified_by"), F.col("ssot_serial_number").alias("machine_id"),
        F.lit(None).cast("string").alias("ssot_serial_number"), *UNIFIED_COLUMNS[1:],
    )
    lost = None
    for feed in FEEDS:
        part = rows[feed].filter(~F.col("usable") & ~named).select(
            F.lit(feed).alias("feed"), "source_file", "row_in_file", "serial_number"
        )
        lost = part if lost is None else lost.union(part)
    return by_serial.union(by_host), lost.distinct()


FORMER_SUFFIX = "-old"  # what the cloud system adds to a machine's former record when it enrolls again
NIGHT = "snapshot_date"


def _traits(exports: Exports, feed: str) -> DataFrame:
    """What both systems know of a machine besides its serial, NULL where missing: its host name
    without domain and suffix, its user, and the first three parts of its OS build."""
    host, user, build = (
        ("device_name", "primary_user_email", "os_version") if feed == CLOUD
        else ("name", "primary_users", "operating_system_build")
    )
    name = F.regexp_replace(host_key(null_tokens(host)), rf"{FORMER_SUFFIX}\z", "")
    who, nobody = user_key(null_tokens(user)), PLACEHOLDER_USER.split("@")[0]
    return exports.of(feed).select(
        NIGHT, "source_file", "row_in_file", F.when(name != "", name).alias("host"),
        F.when(~who.isin("", nobody), who).alias("user"),
        F.nullif(F.regexp_extract(build, r"^\d+\.\d+\.\d+", 0), F.lit("")).alias("build"),
    )


def match_without_serials(exports: Exports) -> DataFrame:
    """For each cloud row, the on-premises row of the same night that describes the same machine.

    Rows match on host name and user, else on host name and build, else on the host name alone if user
    and build don't both differ, else on user and build if no other host has them.  Each of these is a
    key for which the on-premises rows are reduced to one, so the join never builds pairs of rows that
    share a common name."""

    def keyed(rows: DataFrame) -> DataFrame:
        keys = [("host", "user"), ("host", "build"), ("host", None), ("user", "build")]
        entries = [
            F.when(F.col(a).isNotNull() & (F.col(b).isNotNull() if b else F.lit(True)), F.struct(
                F.lit(i).alias("way"), F.col(a).alias("a"), (F.col(b) if b else F.lit("")).alias("b")
            )) for i, (a, b) in enumerate(keys)
        ]
        return rows.select("*", F.inline(F.array_compact(F.array(*entries))))

    key, line = [NIGHT, "way", "a", "b"], ["source_file", "row_in_file"]
    cloud = keyed(_traits(exports, CLOUD)).withColumnsRenamed({c: f"cloud_{c}" for c in line})
    onprem = keyed(_traits(exports, ONPREM)).groupBy(*key).agg(
        F.min(F.struct(*line, "user", "build")).alias("found"),
        (F.coalesce(F.min("host"), F.lit("")) == F.coalesce(F.max("host"), F.lit(""))).alias("one_host"),
    )
    other_user, other_build = (F.col(c) != F.col(f"found.{c}") for c in ("user", "build"))
    likely = F.when(F.col("way") == 2, ~F.coalesce(other_user & other_build, F.lit(False))).when(
        F.col("way") == 3, F.col("one_host")).otherwise(True)
    best = cloud.join(onprem, key).filter(likely).groupBy(NIGHT, *[f"cloud_{c}" for c in line]).agg(
        F.min_by("found", "way").alias("found")
    )
    return best.select(
        NIGHT, *[f"cloud_{c}" for c in line], *[F.col(f"found.{c}").alias(f"onprem_{c}") for c in line]
    )
