"""Reports over the device dimension: the dashboard view, the audits and the KPI measures.

All are single-pass projections or partial/final aggregations over the dimension scan; none
needs a shuffle of row-level data except the grouped reports (one shuffle on the group key).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.labels import management_state, percent_2dp
from fleetrecon.functions.text import equals_ignoring_case, is_blank, lower_trim
from fleetrecon.spec import (
    ASSIGNED,
    AUDIT_STATES,
    MODERN_STATES,
    PLACEHOLDER_USER,
    STALE_SOURCES,
    UNASSIGNED,
    UNKNOWN_COMPLIANCE,
    VIEW_STATES,
)

VIEW_NAME = "vw_unified_endpoints"


def reporting_view(
    dim: DataFrame, placeholder: str = PLACEHOLDER_USER, keep_stored: Sequence[str] = ()
) -> DataFrame:
    """The dashboard view: pass-through columns, filled user and compliance, management state,
    assignment status (tested on the stored user, before filling) and last sync time.
    ``keep_stored`` appends stored dimension columns as ``stored_<name>``."""
    return dim.select(
        "ssot_device_key",
        "ssot_serial_number",
        "ssot_hostname",
        "azure_ad_device_id",
        "sccm_resource_id",
        "hardware_manufacturer",
        "hardware_model",
        "os_family",
        "os_build_version",
        F.coalesce(F.col("primary_user_email"), F.lit(placeholder)).alias("primary_user_email"),
        "in_sccm",
        "in_intune",
        management_state("in_sccm", "in_intune", VIEW_STATES).alias("management_state"),
        F.when(is_blank("primary_user_email"), F.lit(UNASSIGNED))
        .otherwise(F.lit(ASSIGNED))
        .alias("identity_assignment_status"),
        F.coalesce(F.col("compliance_status"), F.lit(UNKNOWN_COMPLIANCE)).alias(
            "clean_compliance_status"
        ),
        F.col("modified_date").alias("last_sync_timestamp"),
        *[F.col(c).alias(f"stored_{c}") for c in keep_stored],
    )


def publish_view(view: DataFrame, name: str = VIEW_NAME) -> DataFrame:
    """Registers the view under a name for SQL and dashboard clients."""
    view.createOrReplaceTempView(name)
    return view


def state_audit(dim: DataFrame) -> DataFrame:
    """Device count and share of the fleet per presence-flag pair present."""
    counts = dim.groupBy("in_sccm", "in_intune").agg(F.count(F.lit(1)).alias("device_count"))
    total = dim.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "in_sccm",
        "in_intune",
        management_state("in_sccm", "in_intune", AUDIT_STATES).alias("management_state"),
        "device_count",
        percent_2dp(F.col("device_count"), total).alias("percentage_of_fleet"),
    )


def has_user(placeholder: str) -> Column:
    """Whether a device has a user other than the placeholder."""
    user = F.col("primary_user_email")
    return user.isNotNull() & ~equals_ignoring_case(user, placeholder)


def gap_audit(dim: DataFrame, placeholder: str = PLACEHOLDER_USER) -> DataFrame:
    """One row: totals, blank serials and host names, NULL users, user completeness rate."""
    total = F.count(F.lit(1))
    return dim.agg(
        total.alias("total_reconciled_assets"),
        F.count_if(is_blank("ssot_serial_number")).alias("missing_serial_numbers"),
        F.count_if(is_blank("ssot_hostname")).alias("missing_hostnames"),
        F.count_if(F.col("primary_user_email").isNull()).alias("unassigned_devices_count"),
        percent_2dp(F.count_if(has_user(placeholder)), total).alias("user_association_completeness_rate"),
    )


def stale_audit(dim: DataFrame, as_of: Column | dt.datetime, days: int = 7) -> DataFrame:
    """Rows whose last reconcile is more than ``days`` calendar days (midnights) before
    ``as_of``."""
    as_of = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    age = F.datediff(F.to_date(as_of), F.to_date("modified_date"))
    return dim.select(
        "ssot_hostname",
        "ssot_serial_number",
        "primary_user_email",
        management_state("in_sccm", "in_intune", STALE_SOURCES).alias("primary_source"),
        F.col("modified_date").alias("last_reconciled_timestamp"),
        age.alias("days_since_pipeline_sync"),
    ).filter(F.col("days_since_pipeline_sync") > F.lit(days))


def kpi_conditions() -> dict[str, Column]:
    """Which reporting-view rows count as modern, compliant and unassigned."""
    return {
        "modern": F.col("management_state").isin(list(MODERN_STATES)),
        "compliant": equals_ignoring_case("clean_compliance_status", "Compliant"),
        "unassigned": F.col("identity_assignment_status") == F.lit(UNASSIGNED),
    }


def rate(part: Column, total: Column) -> Column:
    """``part`` as a share of ``total``; 0 of an empty total."""
    return F.coalesce(F.try_divide(part.cast("double"), total), F.lit(0.0))


KPI_NAMES = ("total_endpoints", "modern_management_rate", "os_compliance_rate", "unassigned_devices_count",
             "last_sync_display")


def kpi_columns() -> list[Column]:
    """The dashboard measures as aggregate columns over reporting-view rows."""
    total = F.count(F.lit(1))
    n = {name: F.count_if(condition) for name, condition in kpi_conditions().items()}
    last = F.max("last_sync_timestamp")
    # Put together from the parts, because date_format would go through the session's time zone.
    hour = F.hour(last)
    last_text = F.concat(
        last.cast("date").cast("string"), F.lit(" "),
        F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0"), F.lit(":"),
        F.lpad(F.minute(last).cast("string"), 2, "0"), F.when(hour < 12, " AM").otherwise(" PM"),
    )
    return [
        total.alias("total_endpoints"),
        rate(n["modern"], total).alias("modern_management_rate"),
        rate(n["compliant"], total).alias("os_compliance_rate"),
        n["unassigned"].alias("unassigned_devices_count"),
        F.concat(
            F.lit("Last Sync: "),
            F.coalesce(last_text, F.lit("Unknown")),
        ).alias("last_sync_display"),
    ]


def kpis(view: DataFrame, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """The KPI measures under an optional filter, for each value of the ``by`` columns."""
    if where is not None:
        view = view.filter(where)
    if by:
        return view.groupBy(*by).agg(*kpi_columns())
    return view.agg(*kpi_columns())


def kpi_cube(view: DataFrame, by: Sequence[str]) -> DataFrame:
    """The KPI measures for each value of either column in ``by``, for each pair of them and for the
    whole view, from one pass over it.  ``slice`` tells which columns a row belongs to, as NULL is a
    value of its own; the row 'total' is there for an empty view too."""
    first, second = by
    slices = {first: [first], second: [second], "both": [first, second], "total": []}
    if view.isEmpty():
        nothing = {c: F.lit(None).cast("string") for c in by}
        return kpis(view).withColumns({"slice": F.lit("total"), **nothing}).select("slice", *by, *KPI_NAMES)
    # The bits of the grouping id are set for the columns that a row does not belong to.
    left_out = F.grouping_id(*[F.col(c) for c in by])
    name = F.when(left_out == 0, "both").when(left_out == 1, first).when(left_out == 2, second).otherwise("total")
    sets = [[F.col(c) for c in columns] for columns in slices.values()]
    cube = view.groupingSets(sets, *[F.col(c) for c in by])
    return cube.agg(name.alias("slice"), *kpi_columns()).select("slice", *by, *KPI_NAMES)


def fleet_audit(dim: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """(section, item, n_devices, percentage): the devices in each management state, those with each
    gap in their data and those that have been silent, per source, for more than ``days`` days."""
    user = F.col("primary_user_email")
    gaps = {
        "total_reconciled_assets": F.lit(True), "missing_serial_numbers": is_blank("ssot_serial_number"),
        "missing_hostnames": is_blank("ssot_hostname"), "unassigned_devices_count": user.isNull(),
        "users_associated": has_user(PLACEHOLDER_USER),
    }
    counted = dim.agg(*[F.count_if(condition).alias(c) for c, condition in gaps.items()])
    found = state_counts(dim).select(F.lit("fleet_state").alias("section"), F.col("management_state").alias("item"), "n")
    found = found.union(counted.select(F.lit("gaps"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).alias("n")) for c in gaps
    ]))))
    silent = stale_audit(dim, as_of, days).groupBy("primary_source").count()
    found = found.union(silent.select(F.lit("silent"), "primary_source", "count"))
    total = dim.agg(F.count(F.lit(1))).scalar()
    return found.select("section", "item", F.col("n").alias("n_devices"), percent_2dp(F.col("n"), total).alias("percentage"))


def compliance_exceptions(dim: DataFrame, placeholder: str = PLACEHOLDER_USER) -> DataFrame:
    """Devices whose stored compliance is present and not 'compliant' (ignoring case and
    trailing spaces), with view columns for follow-up."""
    view = reporting_view(dim, placeholder, keep_stored=("compliance_status",))
    stored = F.col("stored_compliance_status")
    return view.filter(
        stored.isNotNull() & ~equals_ignoring_case(stored, "compliant")
    ).select(
        "ssot_device_key",
        "ssot_serial_number",
        "ssot_hostname",
        "primary_user_email",
        "management_state",
        stored.alias("compliance_status"),
    )


def ownerless_devices(view: DataFrame) -> DataFrame:
    """Devices the view marks unassigned (stored user NULL, empty or only spaces)."""
    return view.filter(F.col("identity_assignment_status") == F.lit(UNASSIGNED)).select(
        "ssot_device_key",
        "ssot_serial_number",
        "ssot_hostname",
        "management_state",
        "last_sync_timestamp",
    )


def user_device_counts(dim: DataFrame) -> DataFrame:
    """Devices per primary user (trimmed, case-insensitive), with cloud and on-prem counts."""
    u = F.col("primary_user_email")
    return (
        dim.filter(~is_blank(u))
        .groupBy(lower_trim(u).alias("user_key"))
        .agg(
            F.count(F.lit(1)).alias("n_devices"),
            F.count_if(F.col("in_intune") == 1).alias("n_cloud"),
            F.count_if(F.col("in_sccm") == 1).alias("n_onprem"),
        )
    )


def hostname_collisions(dim: DataFrame) -> DataFrame:
    """Host names (trimmed, case-insensitive) carried by two or more dimension rows."""
    return (
        dim.groupBy(lower_trim("ssot_hostname").alias("host_key"))
        .agg(
            F.count(F.lit(1)).alias("n_devices"),
            F.array_sort(F.collect_list("ssot_serial_number")).alias("serials"),
            F.array_sort(F.collect_list("ssot_device_key")).alias("keys"),
        )
        .filter(F.col("n_devices") >= 2)
    )


def state_counts(dim: DataFrame) -> DataFrame:
    """(management_state, n) with the audit labels."""
    return dim.groupBy(
        management_state("in_sccm", "in_intune", AUDIT_STATES).alias("management_state")
    ).agg(F.count(F.lit(1)).alias("n"))


def baseline_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change in counts and shares per management state between two dimension versions."""
    b = state_counts(before).withColumnRenamed("n", "before_count")
    a = state_counts(after).withColumnRenamed("n", "after_count")
    nb = before.agg(F.count(F.lit(1))).scalar()
    na = after.agg(F.count(F.lit(1))).scalar()
    j = b.join(a, "management_state", "full_outer").select(
        "management_state",
        F.coalesce("before_count", F.lit(0)).cast("long").alias("before_count"),
        F.coalesce("after_count", F.lit(0)).cast("long").alias("after_count"),
    )
    return j.select(
        "management_state",
        "before_count",
        "after_count",
        (F.col("after_count") - F.col("before_count")).alias("change"),
        F.coalesce(percent_2dp(F.col("before_count"), nb), F.lit(0).cast("decimal(5,2)")).alias(
            "before_pct"
        ),
        F.coalesce(percent_2dp(F.col("after_count"), na), F.lit(0).cast("decimal(5,2)")).alias(
            "after_pct"
        ),
    )


def attach_dimension(facts: DataFrame, view: DataFrame, on: str = "ssot_device_key") -> DataFrame:
    """Facts (logs, department data, ...) with the device columns of the view, on the integer
    surrogate key; facts without a device keep NULLs.  A small view is broadcast by adaptive
    execution at run time."""
    return facts.join(view, on, "left")
