"""Data-quality audits of the raw exports: tokens, formats, duplicates, keys and conflicts.

Most are one scan with a partial/final aggregation.  Counts per key use map-side partial
aggregation, so a placeholder serial held by millions of rows never reaches one task whole;
distinct counts go through Spark's two-level distinct aggregation, which spreads a hot key by
the distinct value first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.functions.recency import hours_between, parse_recency, recency_format
from fleetrecon.functions.text import (
    host_key,
    is_missing,
    is_space_only,
    is_token,
    lower_trim,
    null_tokens,
    serial_key,
)
from fleetrecon.operators.staging import parse_resource_id
from fleetrecon.plans.reconcile import Exports
from fleetrecon.spec import CLOUD, FEED_SPECS, FEEDS, ONPREM


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_value_profile(exports: Exports) -> DataFrame:
    """Per feed and text column: rows, NULLs, missing-value tokens and space-only values.
    One aggregation per feed; the counts are then unpivoted into rows."""
    parts = []
    for f in FEEDS:
        cols = FEED_SPECS[f].text_columns
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in cols:
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                F.count_if(is_token(c)).alias(f"{c}__token"),
                F.count_if(is_space_only(c)).alias(f"{c}__space"),
            ]
        wide = exports.of(f).agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__null").alias("n_null"),
                        F.col(f"{c}__token").alias("n_token"),
                        F.col(f"{c}__space").alias("n_space_only"),
                    )
                    for c in cols
                ]
            )
        )
        parts.append(
            wide.select(F.lit(f).alias("feed"), "n_rows", rows.alias("s")).select(
                "feed", "s.column_name", "n_rows", "s.n_null", "s.n_token", "s.n_space_only"
            )
        )
    return _union_all(parts)


def resource_id_category(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(is_missing(c), "missing")
        .when(c.rlike(r"^[0-9]+\z"), "integer")
        .when(c.rlike(r"^[0-9]+\.0\z"), "integer_dot_zero")
        .otherwise("other")
    )


def resource_id_audit(onprem: DataFrame) -> DataFrame:
    """Rows and distinct texts per resource-id category."""
    return onprem.groupBy(resource_id_category("resource_id").alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("resource_id").alias("n_values")
    )


def exact_duplicate_rows(exports: Exports) -> DataFrame:
    """Export lines delivered more than once, per feed, with the number of copies."""
    parts = [
        exports.of(f)
        .groupBy("source_file", "row_in_file")
        .agg(F.first("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select(F.lit(f).alias("feed"), "source_file", "row_in_file", "snapshot_date", "copies")
        for f in FEEDS
    ]
    return _union_all(parts)


def recency_format_audit(exports: Exports) -> DataFrame:
    """Rows per (feed, night, recency format)."""
    parts = [
        exports.of(f)
        .groupBy("snapshot_date", recency_format(FEED_SPECS[f].recency_column).alias("format"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(f).alias("feed"), "snapshot_date", "format", "n_rows")
        for f in FEEDS
    ]
    return _union_all(parts)


def _keyed_raw(exports: Exports) -> DataFrame:
    return _union_all(
        [
            exports.of(f).select(
                F.lit(f).alias("feed"), "serial_number",
                serial_key("serial_number").alias("serial_key"),
            )
            for f in FEEDS
        ]
    )


def serial_variants(exports: Exports) -> DataFrame:
    """Match keys reached by two or more raw spellings, with the spellings and row counts.
    The set of spellings is merged map-side, so a hot key sends only its distinct spellings."""
    k = _keyed_raw(exports).filter(F.col("serial_key").isNotNull())
    g = k.groupBy("serial_key").agg(
        F.collect_set("serial_number").alias("_set"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select(
        "serial_key",
        F.size("_set").cast("long").alias("n_spellings"),
        F.array_sort("_set").alias("spellings"),
        "n_rows",
    ).filter(F.col("n_spellings") >= 2)


def placeholder_serials(cloud: DataFrame, threshold: int = 10) -> DataFrame:
    """Serial keys carried by ``threshold`` or more distinct cloud device ids."""
    dev = null_tokens("device_id")
    host = null_tokens("device_name")
    return (
        cloud.withColumn("serial_key", serial_key("serial_number"))
        .filter(F.col("serial_key").isNotNull())
        .groupBy("serial_key")
        .agg(
            F.count_distinct(dev).alias("n_devices"),
            F.count_distinct(lower_trim(host)).alias("n_hosts"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_devices") >= threshold)
    )


def snapshot_feed_summary(exports: Exports) -> DataFrame:
    """Per feed and night: files, rows, distinct rows, blank keys, keys and landing times.
    Exact repeats are collapsed first (grouped by file and line), then counted per night."""
    parts = []
    for f in FEEDS:
        lines = exports.of(f).groupBy("snapshot_date", "source_file", "row_in_file").agg(
            F.count(F.lit(1)).alias("_copies"),
            F.first("landed_at").alias("landed_at"),
            serial_key(F.first("serial_number")).alias("serial_key"),
        )
        parts.append(
            lines.groupBy("snapshot_date").agg(
                F.count_distinct("source_file").alias("n_files"),
                F.sum("_copies").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct_rows"),
                F.count_if(F.col("serial_key").isNull()).alias("n_blank_keys"),
                F.count_distinct("serial_key").alias("n_keys"),
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
            ).select(F.lit(f).alias("feed"), "*")
        )
    return _union_all(parts)


def approx_distinct_devices(exports: Exports, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct serial keys per feed and night (one pass; the
    sketches merge map-side, so history of any length costs one scan)."""
    parts = [
        exports.of(f)
        .groupBy("snapshot_date")
        .agg(F.approx_count_distinct(serial_key("serial_number"), rsd).cast("double").alias(
            "approx_keys"))
        .select(F.lit(f).alias("feed"), "snapshot_date", "approx_keys")
        for f in FEEDS
    ]
    return _union_all(parts)


def approx_top_models(cloud: DataFrame, k: int = 20) -> DataFrame:
    """The k most common staged models.  Counting per model with map-side partial aggregation
    is one pass whose shuffle is bounded by the number of distinct models per task; the counts
    are exact, which is within any error allowance, and only k rows reach the driver."""
    model = null_tokens("model")
    counts = (
        cloud.filter(model.isNotNull())
        .groupBy(model.alias("model"))
        .agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    )
    return counts.orderBy(F.col("approx_rows").desc(), F.col("model").asc()).limit(k)


def approx_checkin_quantiles(exports: Exports, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of check-in age (hours) per feed and night."""
    parts = []
    for f in FEEDS:
        t = parse_recency(FEED_SPECS[f].recency_column)
        end = F.to_timestamp_ntz(F.date_add(F.col("snapshot_date"), 1))
        age = hours_between(t, end)
        df = exports.of(f).select("snapshot_date", age.alias("age_hours"))
        q = F.percentile_approx("age_hours", [0.5, 0.95], accuracy)
        g = df.groupBy("snapshot_date").agg(
            F.count("age_hours").alias("n_parsed"), q.alias("_q")
        )
        parts.append(
            g.select(
                F.lit(f).alias("feed"), "snapshot_date", "n_parsed",
                F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"),
            )
        )
    return _union_all(parts)


def _files(exports: Exports) -> DataFrame:
    """One row per export file with ``_min_later``, the earliest landing of any file of the same
    feed that describes a later night (a running minimum over one row per night)."""
    files = _union_all([
        exports.of(f).groupBy("source_file").agg(
            F.first("snapshot_date").alias("snapshot_date"), F.first("landed_at").alias("landed_at")
        ).select(F.lit(f).alias("feed"), "*")
        for f in FEEDS
    ])
    later = Window.partitionBy("feed").orderBy(F.col("snapshot_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nights = (
        files.groupBy("feed", "snapshot_date").agg(F.min("landed_at").alias("_earliest"))
        .select("feed", "snapshot_date", F.min("_earliest").over(later).alias("_min_later"))
    )
    return files.join(nights, ["feed", "snapshot_date"])


def late_files(exports: Exports) -> DataFrame:
    """Files overtaken by a file of a later night that landed strictly earlier.

    Each late file is sent to every later night of its feed, and a running count over that night's
    landing times gives the files that came before it; no file is compared with another one."""
    files = _files(exports)
    nights = exports.feed_nights()
    later_nights = F.when(F.lit(False), F.array().cast("array<date>"))
    for feed in FEEDS:
        all_nights = F.array(*[F.lit(n) for n in nights[feed]]).cast("array<date>")
        later_nights = later_nights.when(
            F.col("feed") == feed, F.filter(all_nights, lambda n: n > F.col("snapshot_date"))
        )
    late = files.filter(F.col("_min_later") < F.col("landed_at"))
    probes = late.select(
        "feed", F.explode(later_nights).alias("night"), "landed_at", F.lit(0).alias("is_file"),
        "source_file", "snapshot_date",
    )
    landed = files.select(
        "feed", F.col("snapshot_date").alias("night"), "landed_at", F.lit(1).alias("is_file"),
        "source_file", "snapshot_date",
    )
    # A late file stands before the files of the same landing time: only earlier ones count.
    before = Window.partitionBy("feed", "night").orderBy("landed_at", "is_file").rowsBetween(
        Window.unboundedPreceding, 0
    )
    counted = probes.union(landed).withColumn("n", F.sum("is_file").over(before))
    return (
        counted.filter(F.col("is_file") == 0)
        .groupBy("feed", "source_file", "snapshot_date", "landed_at")
        .agg(F.sum("n").alias("overtaken_by"))
    )


def cross_feed_conflicts(cloud_w: DataFrame, onprem_w: DataFrame) -> DataFrame:
    """Devices in both feeds whose host name or user differs between the systems."""
    c = cloud_w.select(
        "serial_key", F.col("device_name").alias("cloud_host"),
        F.col("primary_user_email").alias("cloud_user"),
    )
    p = onprem_w.select(
        "serial_key", F.col("name").alias("onprem_host"),
        F.col("primary_users").alias("onprem_user"),
    )
    j = c.join(p, "serial_key")
    ch = lower_trim("cloud_host")
    ph = lower_trim(F.substring_index(F.col("onprem_host"), ".", 1))
    cu = lower_trim(F.substring_index(F.col("cloud_user"), "@", 1))
    after_bs = F.when(
        F.instr(F.col("onprem_user"), "\\") > 0,
        F.substring(F.col("onprem_user"), F.instr(F.col("onprem_user"), "\\") + 1,
                    F.length("onprem_user")),
    ).otherwise(F.col("onprem_user"))
    pu = lower_trim(F.substring_index(after_bs, ",", 1))
    return j.select(
        "serial_key",
        "cloud_host",
        "onprem_host",
        (ch != ph).alias("hostname_differs"),
        "cloud_user",
        "onprem_user",
        (cu != pu).alias("user_differs"),
    )


def multi_user_devices(onprem_w: DataFrame) -> DataFrame:
    """On-prem winners whose primary-user field lists several users."""
    parts = F.filter(
        F.transform(F.split(F.col("primary_users"), ",", -1), lambda x: F.trim(x)),
        lambda x: x != F.lit(""),
    )
    return onprem_w.filter(F.col("primary_users").contains(",")).select(
        "serial_key", F.size(parts).alias("n_users"), parts.alias("users")
    )


def key_export_rows(exports: Exports, dim: DataFrame) -> DataFrame:
    """Every distinct export row with its serial key and the dimension's surrogate key."""
    rows = _union_all(
        [
            exports.of(f)
            .dropDuplicates(["source_file", "row_in_file"])
            .select(
                F.lit(f).alias("feed"), "source_file", "row_in_file",
                serial_key("serial_number").alias("serial_key"),
            )
            for f in FEEDS
        ]
    )
    keys = dim.select(
        F.col("ssot_serial_number").alias("serial_key"), "ssot_device_key"
    )
    return rows.join(keys, "serial_key", "left").select(
        "feed", "source_file", "row_in_file", "serial_key", "ssot_device_key"
    )


def identity_edges(exports: Exports) -> DataFrame:
    """(serial_key, attr) links: a key to each non-missing device id, directory id and host
    key it was seen with.  Distinct, so each link appears once."""
    c = exports.of(CLOUD).select(
        serial_key("serial_number").alias("serial_key"),
        null_tokens("device_id").alias("dev"),
        null_tokens("azure_ad_device_id").alias("aad"),
        host_key(null_tokens("device_name")).alias("host"),
    )
    p = exports.of(ONPREM).select(
        serial_key("serial_number").alias("serial_key"),
        F.lit(None).cast("string").alias("dev"),
        F.lit(None).cast("string").alias("aad"),
        host_key(null_tokens("name")).alias("host"),
    )
    rows = c.unionByName(p).filter(F.col("serial_key").isNotNull())
    attrs = F.array(
        F.when(F.col("dev").isNotNull(), F.concat(F.lit("d:"), "dev")),
        F.when(F.col("aad").isNotNull(), F.concat(F.lit("a:"), "aad")),
        F.when(F.col("host").isNotNull() & (F.col("host") != ""), F.concat(F.lit("h:"), "host")),
    )
    nodes = rows.select("serial_key").distinct()
    edges = (
        rows.select("serial_key", F.explode(F.filter(attrs, lambda x: x.isNotNull())).alias("attr"))
        .distinct()
    )
    return nodes, edges


def feed_landing_lag(exports: Exports) -> DataFrame:
    """Per feed and night: files, hours from the end of the night (next midnight) to the first
    and the last landing of its files, and whether a later night's file landed before one of
    them.  Files are reduced to one row each first, so this reads the exports once."""
    end = F.to_timestamp_ntz(F.date_add(F.col("snapshot_date"), 1))
    lag = hours_between(end, F.col("landed_at"))
    return _files(exports).groupBy("feed", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min(lag).alias("first_lag_hours"),
        F.max(lag).alias("last_lag_hours"),
        F.coalesce(F.max(F.col("_min_later") < F.col("landed_at")), F.lit(False)).alias("overtaken"),
    )


def device_activity(exports: Exports, view: DataFrame) -> DataFrame:
    """Distinct export rows and devices per night, feed and the device's attributes in the
    reporting view; the attributes are NULL for rows without a device.

    Rows are counted per serial before the join, so a serial that many rows share joins once for
    each night."""
    rows = _union_all([
        exports.of(f).dropDuplicates(["source_file", "row_in_file"])
        .groupBy("snapshot_date", serial_key("serial_number").alias("serial_key"))
        .agg(F.count(F.lit(1)).alias("n")).withColumn("feed", F.lit(f))
        for f in FEEDS
    ])
    attributes = ["management_state", "os_family", "clean_compliance_status"]
    devices = view.select(F.col("ssot_serial_number").alias("serial_key"), "ssot_device_key", *attributes)
    return rows.join(devices, "serial_key", "left").groupBy("snapshot_date", "feed", *attributes).agg(
        F.sum("n").alias("n_rows"), F.count_distinct("ssot_device_key").alias("n_devices")
    )


def recovered_serials(exports: Exports) -> DataFrame:
    """Distinct export rows without a serial key, with the number of serial keys that other rows
    of the same machine have, on any night, and that key if it is the only one."""
    machine_ids = {CLOUD: null_tokens("device_id"), ONPREM: parse_resource_id(null_tokens("resource_id"))}
    parts = []
    for f in FEEDS:
        rows = exports.of(f).select(
            "source_file", "row_in_file", "snapshot_date", serial_key("serial_number").alias("serial_key"),
            machine_ids[f].cast("string").alias("machine"),
        )
        known = (
            rows.filter(F.col("serial_key").isNotNull() & F.col("machine").isNotNull())
            .select("machine", "serial_key").distinct().groupBy("machine")
            .agg(F.count(F.lit(1)).alias("n"), F.min("serial_key").alias("found"))
        )
        blank = rows.filter(F.col("serial_key").isNull()).drop("serial_key")
        parts.append(
            blank.dropDuplicates(["source_file", "row_in_file"]).join(known, "machine", "left").select(
                F.lit(f).alias("feed"), "source_file", "row_in_file", "snapshot_date",
                F.coalesce("n", F.lit(0)).alias("n_candidates"),
                F.when(F.col("n") == 1, F.col("found")).alias("serial_key"),
            )
        )
    return _union_all(parts)
