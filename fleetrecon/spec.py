"""Fixed rules of the device-inventory reconciliation.

Everything that must equal the behaviour of the nightly job lives here as plain data: the
missing-value tokens, the export schemas and CSV headers, the field mapping of the two feeds, the
dimension's column widths and the label sets.  Operators take these as parameters, so another
pair of feeds can be described without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Missing-value tokens of the exports: a value equal to one of these (exact, case-sensitive,
# whole value) is treated as missing.  The empty string is one of them.  These are the tokens a
# pandas CSV reader turns into NaN by default.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default filler address for devices with no primary user.
PLACEHOLDER_USER = "unassigned@example.invalid"

CLOUD = "cloud"
ONPREM = "onprem"
FEEDS = (CLOUD, ONPREM)

# Text columns of each export table, in table order (they follow source_file, row_in_file,
# snapshot_date and landed_at).
CLOUD_TEXT_COLUMNS: tuple[str, ...] = (
    "device_id",
    "device_name",
    "compliance",
    "os",
    "os_version",
    "primary_user_email",
    "last_check_in",
    "model",
    "manufacturer",
    "serial_number",
    "azure_ad_device_id",
)
ONPREM_TEXT_COLUMNS: tuple[str, ...] = (
    "name",
    "primary_users",
    "currently_logged_on_user",
    "client_activity",
    "last_online_time",
    "operating_system",
    "operating_system_build",
    "resource_id",
    "serial_number",
)

# CSV header of each export, paired with the staging column it fills, in export order.
CLOUD_HEADERS: tuple[tuple[str, str], ...] = (
    ("Device ID", "device_id"),
    ("Device name", "device_name"),
    ("Compliance", "compliance"),
    ("OS", "os"),
    ("OS version", "os_version"),
    ("Primary user email address", "primary_user_email"),
    ("Last check-in", "last_check_in"),
    ("Model", "model"),
    ("Manufacturer", "manufacturer"),
    ("Serial number", "serial_number"),
    ("Azure AD Device ID", "azure_ad_device_id"),
)
ONPREM_HEADERS: tuple[tuple[str, str], ...] = (
    ("Name", "name"),
    ("Primary User(s)", "primary_users"),
    ("Currently Logged on User", "currently_logged_on_user"),
    ("Client Activity", "client_activity"),
    ("Last Online Time", "last_online_time"),
    ("Operating System", "operating_system"),
    ("Operating System Build", "operating_system_build"),
    ("Resource ID", "resource_id"),
    ("Serial Number", "serial_number"),
)
# The header that identifies each feed in a landing file (they differ only in case).
CLOUD_KEY_HEADER = "Serial number"
ONPREM_KEY_HEADER = "Serial Number"


def export_schema(text_columns: tuple[str, ...]) -> T.StructType:
    """Declared schema of an export table: lineage columns, then every export field as text."""
    return T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("row_in_file", T.LongType()),
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            *[T.StructField(c, T.StringType()) for c in text_columns],
        ]
    )


@dataclass(frozen=True)
class FeedSpec:
    """One source feed: its name, export text columns, match-key and recency columns."""

    name: str
    text_columns: tuple[str, ...]
    key_column: str
    recency_column: str
    headers: tuple[tuple[str, str], ...]


CLOUD_FEED = FeedSpec(CLOUD, CLOUD_TEXT_COLUMNS, "serial_number", "last_check_in", CLOUD_HEADERS)
ONPREM_FEED = FeedSpec(
    ONPREM, ONPREM_TEXT_COLUMNS, "serial_number", "last_online_time", ONPREM_HEADERS
)
FEED_SPECS = {CLOUD: CLOUD_FEED, ONPREM: ONPREM_FEED}

# Unified-row rules: target column -> staged source columns in priority order.  Only NULL falls
# through to the next source.  The match key and the presence flags are handled separately.
UNIFIED_RULES: tuple[tuple[str, tuple[tuple[str, str], ...]], ...] = (
    ("ssot_hostname", ((CLOUD, "device_name"), (ONPREM, "name"))),
    ("azure_ad_device_id", ((CLOUD, "azure_ad_device_id"),)),
    ("sccm_resource_id", ((ONPREM, "resource_id"),)),
    ("hardware_manufacturer", ((CLOUD, "manufacturer"),)),
    ("hardware_model", ((CLOUD, "model"),)),
    ("os_family", ((CLOUD, "os"), (ONPREM, "operating_system"))),
    ("os_build_version", ((CLOUD, "os_version"), (ONPREM, "operating_system_build"))),
    ("primary_user_email", ((CLOUD, "primary_user_email"), (ONPREM, "primary_users"))),
    ("compliance_status", ((CLOUD, "compliance"),)),
)

# The eleven attributes an upsert overwrites, in dimension order.
DIMENSION_ATTRIBUTES: tuple[str, ...] = (
    "ssot_hostname",
    "azure_ad_device_id",
    "sccm_resource_id",
    "hardware_manufacturer",
    "hardware_model",
    "os_family",
    "os_build_version",
    "primary_user_email",
    "in_sccm",
    "in_intune",
    "compliance_status",
)

UNIFIED_COLUMNS: tuple[str, ...] = (
    "ssot_serial_number",
    "ssot_hostname",
    "azure_ad_device_id",
    "sccm_resource_id",
    "hardware_manufacturer",
    "hardware_model",
    "os_family",
    "os_build_version",
    "primary_user_email",
    "in_sccm",
    "in_intune",
    "compliance_status",
)

DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("ssot_device_key", T.LongType()),
        T.StructField("ssot_serial_number", T.StringType()),
        T.StructField("ssot_hostname", T.StringType()),
        T.StructField("azure_ad_device_id", T.StringType()),
        T.StructField("sccm_resource_id", T.IntegerType()),
        T.StructField("hardware_manufacturer", T.StringType()),
        T.StructField("hardware_model", T.StringType()),
        T.StructField("os_family", T.StringType()),
        T.StructField("os_build_version", T.StringType()),
        T.StructField("primary_user_email", T.StringType()),
        T.StructField("in_sccm", T.IntegerType()),
        T.StructField("in_intune", T.IntegerType()),
        T.StructField("compliance_status", T.StringType()),
        T.StructField("last_seen_date", T.TimestampNTZType()),
        T.StructField("modified_date", T.TimestampNTZType()),
    ]
)
DIMENSION_COLUMNS: tuple[str, ...] = tuple(f.name for f in DIMENSION_SCHEMA.fields)

# Columns of the dimension that are never NULL, and those whose values are unique.
REQUIRED_COLUMNS = ("ssot_device_key", "ssot_serial_number", "ssot_hostname", "in_sccm", "in_intune")
UNIQUE_COLUMNS = ("ssot_device_key", "ssot_serial_number")

# Declared widths of the dimension's text columns, in characters.
DIMENSION_WIDTHS: tuple[tuple[str, int], ...] = (
    ("ssot_serial_number", 255),
    ("ssot_hostname", 255),
    ("azure_ad_device_id", 255),
    ("hardware_manufacturer", 100),
    ("hardware_model", 255),
    ("os_family", 100),
    ("os_build_version", 100),
    ("primary_user_email", 255),
    ("compliance_status", 100),
)

# Label sets of the presence-flag pair (in_sccm, in_intune): labels for (1,1), (1,0), (0,1) and
# for any other pair.
VIEW_STATES = ("Co-Managed (Both)", "SCCM-Only (Legacy)", "Intune-Only (Cloud)", "Orphaned/Stale")
AUDIT_STATES = (
    "Co-Managed (Both)",
    "SCCM-Only (Legacy)",
    "Intune-Only (Cloud)",
    "Orphaned/Error State",
)
STALE_SOURCES = ("Co-Managed", "SCCM", "Intune", "Co-Managed")
OFFLINE_STATES = ("Co-Managed", "SCCM-Only", "Intune-Only", None)

MODERN_STATES = ("Intune-Only (Cloud)", "Co-Managed (Both)")
UNASSIGNED = "Unassigned Device"
ASSIGNED = "Assigned to User"
UNKNOWN_COMPLIANCE = "Unknown/Not Enrolled"
