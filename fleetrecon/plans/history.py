"""Every night at once: staging, winners and unified rows for all nights in one job.

Instead of looping over nights on the driver, each export row is tagged with the nights whose
staging it belongs to (its own night, plus later nights on which its feed sent nothing), and
all per-night work groups by (night, key).  The tagging table has one row per (feed, night), so
its size is bounded by the number of calendar days covered and it can be broadcast.

On top of that sit the replay of the dimension (set-based: a serial's row after night D is its
latest non-quarantined unified row up to D, else its stored row; new serials are keyed in the
order of their first night, then serial) and the history reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.functions.labels import management_state
from fleetrecon.functions.text import equals_ignoring_case
from fleetrecon.operators import dedup, dimension, merge, staging
from fleetrecon.operators.sequence import number_rows
from fleetrecon.plans import reports
from fleetrecon.plans.reconcile import Exports, rule_columns
from fleetrecon.spec import (
    CLOUD,
    DIMENSION_ATTRIBUTES,
    DIMENSION_COLUMNS,
    FEED_SPECS,
    FEEDS,
    VIEW_STATES,
)

NIGHT = "snapshot_date"
# Largest night table that is broadcast; beyond it the tables are joined by a shuffle.
BROADCAST_MAX_NIGHTS = 100_000


def _nights_side(exports: Exports, df: DataFrame) -> DataFrame:
    """Broadcasts a table with at most one row per (feed, night) when the number of nights,
    already known from :meth:`Exports.feed_nights`, is within :data:`BROADCAST_MAX_NIGHTS`."""
    n = len(exports.night_list())
    return F.broadcast(df) if n <= BROADCAST_MAX_NIGHTS else df


def nights_indexed(exports: Exports) -> DataFrame:
    """(snapshot_date, night_idx, prev_night): every night with rows in either export, in
    order.  One row per night, so it is small and may be broadcast."""
    w = Window.orderBy(NIGHT)
    return exports.nights().select(
        NIGHT,
        (F.row_number().over(w) - 1).alias("night_idx"),
        F.lag(NIGHT).over(w).alias("prev_night"),
    )


def staging_map(exports: Exports, feed: str) -> DataFrame:
    """(snapshot_date, staged_night): the night whose rows a feed's staging holds on each
    night, its own when it has rows, else its latest earlier night."""
    nights = exports.nights()
    own = exports.of(feed).select(F.col(NIGHT).alias("_own")).distinct()
    j = nights.join(own, nights[NIGHT] == own["_own"], "left")
    w = Window.orderBy(NIGHT).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(NIGHT, F.last("_own", ignorenulls=True).over(w).alias("staged_night")).filter(
        F.col("staged_night").isNotNull()
    )


def staged_all(exports: Exports, feed: str) -> DataFrame:
    """Staged rows of every night, tagged with the night they stage (snapshot_date)."""
    m = _nights_side(exports, staging_map(exports, feed))
    src = exports.of(feed).withColumnRenamed(NIGHT, "_src_night")
    tagged = src.join(m, src["_src_night"] == m["staged_night"]).drop("staged_night", "_src_night")
    return staging.staged_values(tagged, FEED_SPECS[feed])


def keyed_all(exports: Exports, feed: str) -> DataFrame:
    """Staged rows with a non-blank serial key, for every night (exact repeats kept: they
    change neither a night's winners nor its set of keys)."""
    from fleetrecon.functions.text import serial_key

    spec = FEED_SPECS[feed]
    return (
        staged_all(exports, feed)
        .withColumn("serial_key", serial_key(spec.key_column))
        .filter(F.col("serial_key").isNotNull())
    )


def winners_all(exports: Exports, feed: str, columns: list[str] | None = None) -> DataFrame:
    """Latest row per (night, serial key) of a feed, recency compared as text, carrying the
    staged ``columns`` (by default those the merge rules read)."""
    spec = FEED_SPECS[feed]
    columns = rule_columns(feed) if columns is None else columns
    return dedup.latest_per_key(
        keyed_all(exports, feed), dedup.text_order(spec),
        ["source_file", "row_in_file", *columns], key=[NIGHT, "serial_key"],
        count=False,
    )


def unified_all(exports: Exports) -> DataFrame:
    """Unified rows of every night: (snapshot_date, unified columns)."""
    w = {f: winners_all(exports, f) for f in FEEDS}
    return merge.unify_winners(w, groups=[NIGHT])


def violations_all(unified: DataFrame) -> DataFrame:
    """(snapshot_date, ssot_serial_number, rule) for every night."""
    return dimension.constraint_violations(unified, keys=(NIGHT, "ssot_serial_number"))


def passing_all(unified: DataFrame, violations: DataFrame | None = None) -> DataFrame:
    """Unified rows of every night that break no constraint (a row filter)."""
    return dimension.split_quarantine(unified)


def run_time_of(night: Column) -> Column:
    """03:00 on the morning after the night, as timestamp_ntz."""
    return F.make_timestamp_ntz(
        F.year(F.date_add(night, 1)), F.month(F.date_add(night, 1)),
        F.dayofmonth(F.date_add(night, 1)), F.lit(3), F.lit(0), F.lit(0),
    )


def dimension_history(exports: Exports, dim: DataFrame, unified: DataFrame | None = None,
                      violations: DataFrame | None = None) -> DataFrame:
    """The dimension as it stands after each night: (snapshot_date, dimension columns).

    Equals running the nightly upsert night after night from ``dim``: a serial's attributes
    after night D come from its latest non-quarantined unified row up to D (modified at that
    night's run time), else from its stored row; a serial new to the dimension appears from
    its first non-quarantined night, keyed after the stored maximum in the order of (first
    night, serial).

    Stored rows, nightly rows and one placeholder row per (serial, night) are unioned and one
    window per serial carries the latest values forward, so the rows of a serial are shuffled
    once; each window holds at most two rows per night, so no group grows with the data."""
    unified = unified if unified is not None else unified_all(exports)
    ok = passing_all(unified)
    nights = _nights_side(exports, nights_indexed(exports))
    n_last = nights.agg(F.max("night_idx")).scalar()
    attrs = [*DIMENSION_ATTRIBUTES, "modified_date"]

    seen = ok.join(nights.select(NIGHT, "night_idx"), NIGHT).select(
        "ssot_serial_number", "night_idx",
        F.struct(*DIMENSION_ATTRIBUTES, run_time_of(F.col(NIGHT)).alias("modified_date")).alias("_u"),
    )
    stored = dim.select(*DIMENSION_COLUMNS)
    first_seen = seen.groupBy("ssot_serial_number").agg(F.min("night_idx").alias("_first_night"))
    new = first_seen.join(stored.select("ssot_serial_number"), "ssot_serial_number", "left_anti")
    new_keys = number_rows(
        new, [F.col("_first_night").asc(), F.col("ssot_serial_number").asc()], out="_i"
    ).select(
        "ssot_serial_number", "_first_night",
        (F.col("_i") + dimension.max_key(dim).scalar()).cast("long").alias("_new_key"),
    )
    none_u = F.lit(None).cast(seen.schema["_u"].dataType)
    events = (
        # Stored rows come first (night -1) with their key and last-seen time.
        stored.select(
            "ssot_serial_number", F.lit(-1).alias("night_idx"), F.lit(2).alias("_kind"),
            F.struct(*attrs).alias("_u"), F.col("ssot_device_key").alias("_key"),
            F.col("last_seen_date").alias("_last_seen"),
        )
        .unionByName(seen.select(
            "ssot_serial_number", "night_idx", F.lit(1).alias("_kind"), "_u",
            F.lit(None).cast("long").alias("_key"),
            F.lit(None).cast("timestamp_ntz").alias("_last_seen"),
        ))
        .unionByName(new_keys.select(
            "ssot_serial_number", F.col("_first_night").alias("night_idx"),
            F.lit(1).alias("_kind"), none_u.alias("_u"), F.col("_new_key").alias("_key"),
            F.lit(None).cast("timestamp_ntz").alias("_last_seen"),
        ))
        # One placeholder per night from the serial's start; it receives the carried state.
        .unionByName(
            stored.select("ssot_serial_number", F.lit(0).alias("_start"))
            .unionByName(new_keys.select("ssot_serial_number",
                                         F.col("_first_night").alias("_start")))
            .select(
                "ssot_serial_number",
                F.explode(F.sequence(F.col("_start"), n_last)).alias("night_idx"),
                F.lit(0).alias("_kind"), none_u.alias("_u"),
                F.lit(None).cast("long").alias("_key"),
                F.lit(None).cast("timestamp_ntz").alias("_last_seen"),
            )
        )
    )
    w = Window.partitionBy("ssot_serial_number").orderBy(
        F.col("night_idx").asc(), F.col("_kind").desc()
    ).rowsBetween(Window.unboundedPreceding, 0)
    carried = events.select(
        "ssot_serial_number", "night_idx", "_kind",
        F.last("_u", ignorenulls=True).over(w).alias("_u"),
        F.last("_key", ignorenulls=True).over(w).alias("_key"),
        F.last("_last_seen", ignorenulls=True).over(w).alias("_last_seen"),
    ).filter(F.col("_kind") == 0)
    out = carried.join(nights.select(NIGHT, "night_idx"), "night_idx")
    cols = []
    for c in DIMENSION_COLUMNS:
        if c == "ssot_serial_number":
            cols.append(F.col(c))
        elif c == "ssot_device_key":
            cols.append(F.col("_key").alias(c))
        elif c == "last_seen_date":
            cols.append(F.col("_last_seen").alias(c))
        else:
            cols.append(F.col(f"_u.{c}").alias(c))
    return out.select(NIGHT, *cols)


def dimension_after(exports: Exports, dim: DataFrame) -> DataFrame:
    """The dimension after the last night: the last version of :func:`dimension_history`, without those
    between.  Only the latest row of each serial that breaks no constraint counts."""
    key = dimension.KEY
    latest = passing_all(unified_all(exports)).groupBy(key).agg(
        F.max_by(F.struct(*DIMENSION_ATTRIBUTES), NIGHT).alias("_row"),
        F.min(NIGHT).alias("_first"), F.max(NIGHT).alias("_last"),
    )
    new = number_rows(
        latest.select(key, "_first").join(dim.select(key), key, "left_anti"), [F.col("_first"), F.col(key)], out="_i"
    )
    keys = new.select(key, (F.col("_i") + dimension.max_key(dim).scalar()).cast("long").alias("ssot_device_key"))
    source = latest.select(key, "_row.*", run_time_of(F.col("_last")).alias("_run_time"))
    return dimension.upsert(dim, source, F.col("_run_time"), keys)


def kpi_trend(exports: Exports, dim: DataFrame) -> DataFrame:
    """Dashboard measures of the dimension after every night.

    Whether a device counts towards a measure changes only with a new row of its own: the stored
    one, then one for each night that exports it.  Every row gives the change against the row
    before it.  The changes are summed per night and then over the nights, so devices need no row
    for the nights between."""
    columns = ["ssot_serial_number", *DIMENSION_ATTRIBUTES]
    rows = dim.select(F.lit(None).cast("date").alias(NIGHT), *columns).union(
        passing_all(unified_all(exports)).select(NIGHT, *columns)
    )
    unused = {"ssot_device_key": F.lit(None).cast("long"),
              "modified_date": F.lit(None).cast("timestamp_ntz")}
    view = reports.reporting_view(rows.withColumns(unused), keep_stored=(NIGHT,))
    counted = {"total": F.lit(True), **reports.kpi_conditions()}
    now = view.select(
        "ssot_serial_number", F.col(f"stored_{NIGHT}").alias(NIGHT),
        *[F.when(condition, 1).otherwise(0).alias(c) for c, condition in counted.items()],
    )
    device = Window.partitionBy("ssot_serial_number").orderBy(F.col(NIGHT).asc_nulls_first())
    changes = now.select(NIGHT, *[(F.col(c) - F.lag(c, 1, 0).over(device)).alias(c) for c in counted])
    no_change = exports.nights().select(NIGHT, *[F.lit(0).alias(c) for c in counted])
    per_night = changes.union(no_change).groupBy(NIGHT).agg(*[F.sum(c).alias(c) for c in counted])
    until = Window.orderBy(F.col(NIGHT).asc_nulls_first())  # one row per night
    sums = per_night.select(NIGHT, *[F.sum(c).over(until).alias(c) for c in counted])
    return sums.filter(F.col(NIGHT).isNotNull()).select(
        NIGHT, F.col("total").alias("total_endpoints"),
        reports.rate(F.col("modern"), F.col("total")).alias("modern_management_rate"),
        reports.rate(F.col("compliant"), F.col("total")).alias("os_compliance_rate"),
        F.col("unassigned").alias("unassigned_devices_count"),
    )


def attribute_periods(dim: DataFrame, hist: DataFrame) -> DataFrame:
    """The ledger of the dimension: a row for each device and unbroken run of versions with equal
    attributes.  ``dim`` is the version before the first night, ``hist`` holds those after each
    night (:func:`dimension_history`).  A device has at most one row per night to sort."""
    columns = ["ssot_device_key", "ssot_serial_number", *DIMENSION_ATTRIBUTES]
    rows = dim.select(F.lit(None).cast("date").alias("valid_from"), *columns).union(
        hist.select(NIGHT, *columns)
    )
    device = Window.partitionBy("ssot_device_key").orderBy(F.col("valid_from").asc_nulls_first())
    now = F.struct(*DIMENSION_ATTRIBUTES)
    changed = rows.withColumn("_same", now.eqNullSafe(F.lag(now).over(device))).filter(~F.col("_same"))
    valid_to = F.lead("valid_from").over(device)
    return changed.select(
        "ssot_device_key", F.row_number().over(device).alias("version_no"), *columns[1:],
        "valid_from", valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"),
    )


def state_of(unified: DataFrame) -> Column:
    return management_state("in_sccm", "in_intune", VIEW_STATES)


def fleet_state_history(unified: DataFrame) -> DataFrame:
    """(snapshot_date, management_state, device_count) over each night's unified rows."""
    return unified.groupBy(NIGHT, state_of(unified).alias("management_state")).agg(
        F.count(F.lit(1)).alias("device_count")
    )


def migration_transitions(exports: Exports, unified: DataFrame) -> DataFrame:
    """State moves of every serial between consecutive nights, 'Absent' on a missing side."""
    nights = _nights_side(exports, nights_indexed(exports).filter(F.col("prev_night").isNotNull()))
    cur = unified.select(NIGHT, "ssot_serial_number", state_of(unified).alias("state_after"))
    prev = unified.select(
        F.col(NIGHT).alias("prev_night"), "ssot_serial_number",
        state_of(unified).alias("state_before"),
    ).join(nights.select(NIGHT, "prev_night"), "prev_night").drop("prev_night")
    cur = cur.join(nights.select(NIGHT), NIGHT)
    j = prev.join(cur, [NIGHT, "ssot_serial_number"], "full_outer")
    return j.groupBy(
        NIGHT,
        F.coalesce("state_before", F.lit("Absent")).alias("state_before"),
        F.coalesce("state_after", F.lit("Absent")).alias("state_after"),
    ).agg(F.count(F.lit(1)).alias("n_devices"))


def device_churn(exports: Exports) -> DataFrame:
    """Per feed and night after the first: keys added, removed and kept."""
    nights = _nights_side(exports, nights_indexed(exports).filter(F.col("prev_night").isNotNull()))
    parts = []
    for f in FEEDS:
        keys = keyed_all(exports, f).select(NIGHT, "serial_key").distinct()
        prev = keys.withColumnRenamed(NIGHT, "prev_night").join(
            nights.select(NIGHT, "prev_night"), "prev_night"
        ).select(NIGHT, "serial_key", F.lit(1).alias("_p"))
        cur = keys.join(nights.select(NIGHT), NIGHT).select(NIGHT, "serial_key", F.lit(1).alias("_c"))
        j = prev.join(cur, [NIGHT, "serial_key"], "full_outer")
        counts = j.groupBy(NIGHT).agg(
            F.count_if(F.col("_p").isNull()).alias("added"),
            F.count_if(F.col("_c").isNull()).alias("removed"),
            F.count_if(F.col("_p").isNotNull() & F.col("_c").isNotNull()).alias("kept"),
        )
        # Nights on which neither night has a key still get a row of zeros.
        counts = nights.select(NIGHT).join(counts, NIGHT, "left").select(
            F.lit(f).alias("feed"), NIGHT,
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "removed", "kept")],
        )
        parts.append(counts)
    return parts[0].unionByName(parts[1])


def owner_changes(exports: Exports) -> DataFrame:
    """Cloud winners whose primary user changed from the previous night."""
    from fleetrecon.functions.text import lower_trim

    nights = _nights_side(exports, nights_indexed(exports).filter(F.col("prev_night").isNotNull()))
    w = winners_all(exports, CLOUD, ["primary_user_email"]).select(
        NIGHT, "serial_key", "primary_user_email"
    )
    prev = w.withColumnRenamed(NIGHT, "prev_night").withColumnRenamed(
        "primary_user_email", "previous_user"
    ).join(nights.select(NIGHT, "prev_night"), "prev_night").drop("prev_night")
    cur = w.withColumnRenamed("primary_user_email", "new_user")
    j = prev.join(cur, [NIGHT, "serial_key"])
    differ = ~lower_trim("previous_user").eqNullSafe(lower_trim("new_user"))
    return j.filter(differ).select("serial_key", NIGHT, "previous_user", "new_user")


def compliance_episodes(exports: Exports) -> DataFrame:
    """One row per device and unbroken run of nights on which its cloud row fails compliance, with what
    ended the run: 'compliant', 'unknown' (no status), 'absent', or 'ongoing' on the last night.

    Only nights with cloud rows count.  A device has at most one row per night to sort."""
    order = Window.orderBy(NIGHT)
    nights = exports.cloud.select(NIGHT).distinct().withColumn("_i", F.row_number().over(order))
    last = nights.agg(F.max("_i")).scalar()
    staged = dedup.keyed_rows(staging.staged_values(exports.cloud, FEED_SPECS[CLOUD]), FEED_SPECS[CLOUD], False)
    winners = dedup.latest_per_key(
        staged, dedup.text_order(FEED_SPECS[CLOUD]), ["compliance"], key=[NIGHT, "serial_key"], count=False
    ).join(_nights_side(exports, nights), NIGHT)

    status, device = F.col("compliance"), Window.partitionBy("serial_key").orderBy("_i")
    fails = status.isNotNull() & ~equals_ignoring_case(status, "compliant")
    follows = F.lag("_i").over(device) == F.col("_i") - 1
    after = F.lead(F.struct("_i", "compliance")).over(device)
    ended_by = (
        F.when(F.col("_i") == last, "ongoing").when(~F.coalesce(after["_i"] == F.col("_i") + 1, F.lit(False)), "absent")
        .when(after["compliance"].isNull(), "unknown").otherwise("compliant")
    )
    rows = winners.withColumn("_fails", fails).select(
        "serial_key", NIGHT, "_i", "_fails", ended_by.alias("_ended_by"),
        F.when(follows & F.lag("_fails").over(device), 0).otherwise(1).alias("_new"),
    )
    runs = rows.filter("_fails").withColumn("_run", F.sum("_new").over(device))
    return runs.groupBy("serial_key", "_run").agg(
        F.min(NIGHT).alias("first_night"), F.max(NIGHT).alias("last_night"),
        F.count(F.lit(1)).cast("int").alias("n_nights"), F.max_by("_ended_by", "_i").alias("ended_by"),
    ).drop("_run")


def quarantine_history(violations: DataFrame) -> DataFrame:
    """Every night's violations with the number of nights each (serial, rule) failed."""
    w = Window.partitionBy("ssot_serial_number", "rule")
    return violations.select(
        NIGHT, "ssot_serial_number", "rule", F.count(F.lit(1)).over(w).alias("nights_failing")
    )


def device_lifecycle(exports: Exports, unified: DataFrame) -> DataFrame:
    """One row per serial seen on any night: first and last night present, nights present in
    total and per feed, and its management state on the latest night ('Absent' when it was not
    in that night's unified rows).  One grouped aggregation per serial."""
    last = nights_indexed(exports).agg(F.max(NIGHT)).scalar()
    state = state_of(unified)
    return unified.groupBy("ssot_serial_number").agg(
        F.min(NIGHT).alias("first_night"),
        F.max(NIGHT).alias("last_night"),
        F.count(F.lit(1)).alias("nights_present"),
        F.count_if(F.col("in_intune") == 1).alias("nights_cloud"),
        F.count_if(F.col("in_sccm") == 1).alias("nights_onprem"),
        F.coalesce(F.max(F.when(F.col(NIGHT) == last, state)), F.lit("Absent")).alias(
            "latest_state"
        ),
    )
