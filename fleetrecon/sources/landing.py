"""Raw files of a landing folder: discovery, encoding detection, CSV parsing and profiling.

The landing table holds one row per file (path, modification time, size, bytes).  Everything
below is built-in Spark expressions evaluated per file row, so files are spread over tasks and no
Python runs per row:

* encoding: ``is_valid_utf8`` over the bytes, else Windows-1252 when no byte is one of the five
  it leaves undefined, else unreadable; decided per whole file.
* decoding: UTF-8 directly; Windows-1252 as ISO-8859-1 followed by a ``translate`` of the 27
  code points where the two differ (the table is derived from Python's codec, not typed in).
* records: one regular expression extracts records, another one their fields.  Quantifiers are
  possessive, so long fields never backtrack.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.text import null_tokens
from fleetrecon.operators.staging import parse_resource_id
from fleetrecon.spec import (
    CLOUD,
    CLOUD_HEADERS,
    CLOUD_KEY_HEADER,
    MISSING_TOKENS,
    ONPREM,
    ONPREM_HEADERS,
    ONPREM_KEY_HEADER,
)

# Bytes that Windows-1252 leaves undefined.
CP1252_UNDEFINED = (0x81, 0x8D, 0x8F, 0x90, 0x9D)
_HIGH = bytes(b for b in range(0x80, 0xA0) if b not in CP1252_UNDEFINED)
# Characters ISO-8859-1 gives those bytes, and the characters Windows-1252 gives them.
_LATIN1_CHARS = _HIGH.decode("latin-1")
_CP1252_CHARS = _HIGH.decode("cp1252")
_UNDEFINED_CLASS = "[" + "".join(f"\\x{{{b:02X}}}" for b in CP1252_UNDEFINED) + "]"

# A quote opens a quoted field only at the field's start; anywhere else it is ordinary text, and so
# is what follows the closing quote.  A quoted field may hold commas and line breaks.
_QUOTED = r'"(?:[^"]++|"")*+(?:"[^,\n]*+|\z)'
_FIELD = rf'(?:{_QUOTED}|[^",\n][^,\n]*+)?+'
RECORD_RE = rf'(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+'
FIELD_RE = rf'(?<=^|,){_FIELD}'


def discover_exports(landing: DataFrame) -> DataFrame:
    """(path, format) of comma-separated files and workbooks, by case-sensitive suffix."""
    return landing.select(
        "path",
        F.when(F.col("path").endswith(".csv"), F.lit("csv"))
        .when(F.col("path").endswith(".xlsx"), F.lit("xlsx"))
        .alias("format"),
    ).filter(F.col("format").isNotNull())


def _encoding() -> Column:
    """'utf-8', 'cp1252' or 'unreadable' for the bytes in ``content``."""
    latin1 = F.decode(F.col("content"), "ISO-8859-1")
    return (
        F.when(F.is_valid_utf8(F.col("content").cast("string")), F.lit("utf-8"))
        .when(~latin1.rlike(_UNDEFINED_CLASS), F.lit("cp1252"))
        .otherwise(F.lit("unreadable"))
    )


def detect_encoding(landing: DataFrame) -> DataFrame:
    """(path, encoding, has_bom) of every '.csv' file, decided per whole file."""
    return landing.filter(F.col("path").endswith(".csv")).select(
        "path",
        _encoding().alias("encoding"),
        (F.substring(F.col("content"), 1, 3) == F.lit(bytes([0xEF, 0xBB, 0xBF]))).alias("has_bom"),
    )


def decoded_files(landing: DataFrame) -> DataFrame:
    """(path, modified_at, encoding, text): CSV files as text, byte-order mark dropped; text is
    NULL for unreadable files."""
    files = landing.filter(F.col("path").endswith(".csv")).withColumn("encoding", _encoding())
    utf8 = F.regexp_replace(F.decode(F.col("content"), "UTF-8"), r"^\x{FEFF}", "")
    cp1252 = F.translate(F.decode(F.col("content"), "ISO-8859-1"), _LATIN1_CHARS, _CP1252_CHARS)
    return files.select(
        "path",
        "modified_at",
        "encoding",
        F.when(F.col("encoding") == "utf-8", utf8)
        .when(F.col("encoding") == "cp1252", cp1252)
        .alias("text"),
    )


def split_fields(record: Column) -> Column:
    """Fields of one CSV record: enclosing quotes removed, doubled quotes made single."""
    quoted = r'(?s)^"((?:[^"]++|"")*+)"?+(.*)$'

    def unquote(f: Column) -> Column:
        inside = F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inside, F.regexp_extract(f, quoted, 2))).otherwise(f)

    return F.transform(F.regexp_extract_all(record, F.lit(FIELD_RE), 0), unquote)


def _without_cr(record: Column) -> Column:
    return F.regexp_replace(record, r"\r\z", "")


def file_headers(landing: DataFrame) -> DataFrame:
    """(path, modified_at, text, header): every readable CSV file with its header fields,
    header-only files included."""
    return decoded_files(landing).filter(F.col("text").isNotNull()).select(
        "path", "modified_at", "text",
        split_fields(_without_cr(F.regexp_extract("text", RECORD_RE, 0))).alias("header"),
    )


def file_records(files: DataFrame) -> DataFrame:
    """One row per data record of the files of :func:`file_headers`, with ``record_no`` and
    ``fields`` in place of the text.  Blank lines are skipped."""
    records = F.regexp_extract_all("text", F.lit(RECORD_RE), 0)
    kept = [c for c in files.columns if c != "text"]
    return (
        files.select(*kept, F.posexplode(records).alias("_i", "_record"))
        .filter(F.col("_i") > 0)
        .select(*kept, F.col("_i").cast("long").alias("record_no"),
                split_fields(_without_cr(F.col("_record"))).alias("fields"))
    )


def cell_value(c: Column) -> Column:
    """NULL for an empty field or a missing-value token, else the text unchanged."""
    return null_tokens(c, MISSING_TOKENS)


def parse_exports(landing: DataFrame) -> DataFrame:
    """(path, record_no, column_name, value): long-form cells of every readable CSV file.
    Short records give NULL for the missing columns; extra fields are dropped."""
    recs = file_records(file_headers(landing))
    return recs.select(
        "path", "record_no", "fields", F.posexplode("header").alias("_c", "column_name")
    ).select(
        "path",
        "record_no",
        "column_name",
        cell_value(F.get(F.col("fields"), F.col("_c"))).alias("value"),
    )


def sample_records(landing: DataFrame, n: int = 5) -> DataFrame:
    """(path, record_no, column_names, values): the first ``n`` data records of every readable CSV file
    that has a header, as lists in the order of its columns.  Short records are filled up with NULL
    and extra fields dropped.  A file without records gives one of number 0 with only NULLs."""
    files = file_headers(landing).filter(F.size("header") > 0)
    # Record 0 is the header; it is kept where no other follows.
    records = F.slice(F.regexp_extract_all("text", F.lit(RECORD_RE), 0), 1, n + 1)
    first = F.when(F.size("_records") > 1, 1).otherwise(0)
    fields = split_fields(_without_cr(F.col("_record")))
    value = F.transform("header", lambda _, i: F.when(F.col("_i") > 0, cell_value(F.get(fields, i))))
    return (
        files.select("path", "header", records.alias("_records"))
        .select("path", "header", first.alias("_first"), F.posexplode("_records").alias("_i", "_record"))
        .filter(F.col("_i") >= F.col("_first"))
        .select("path", F.col("_i").cast("long").alias("record_no"), F.col("header").alias("column_names"),
                value.alias("values"))
    )


def unreadable_files(landing: DataFrame) -> DataFrame:
    """(path, reason) of CSV files that cannot be decoded, reported instead of failing."""
    return detect_encoding(landing).filter(F.col("encoding") == "unreadable").select(
        "path", F.lit("not UTF-8 or Windows-1252").alias("reason")
    )


INTEGER_RE = r"^-?[0-9]+\z"
DECIMAL_RE = r"^-?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)\z"


def profile_exports(landing: DataFrame) -> DataFrame:
    """Column dictionary: one row per (file, header column) with inferred type and the first
    non-NULL value over the whole file; one 'error' row per unreadable CSV and one
    'unsupported' row per workbook."""
    headers = file_headers(landing).select(
        "path", F.posexplode("header").alias("_c", "column_name")
    )
    cells = parse_exports(landing).filter(F.col("value").isNotNull())
    stats = cells.groupBy("path", "column_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("value").rlike(INTEGER_RE)).alias("_ints"),
        F.count_if(F.col("value").rlike(DECIMAL_RE)).alias("_decs"),
        F.min_by("value", "record_no").alias("Sample_Value"),
    )
    dtype = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.lit("string"))
        .when(F.col("_ints") == F.col("_n"), F.lit("bigint"))
        .when(F.col("_decs") == F.col("_n"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    columns = headers.join(stats, ["path", "column_name"], "left").select(
        F.col("path").alias("Source_File"),
        F.col("column_name").alias("Source_Column"),
        F.lit("UNMAPPED").alias("Target_SSOT_Field"),
        dtype.alias("Data_Type"),
        "Sample_Value",
    )
    found = discover_exports(landing)
    enc = detect_encoding(landing)
    errors = enc.filter(F.col("encoding") == "unreadable").select(
        F.col("path").alias("Source_File"),
        F.lit(None).cast("string").alias("Source_Column"),
        F.lit("UNMAPPED").alias("Target_SSOT_Field"),
        F.lit("error").alias("Data_Type"),
        F.lit(None).cast("string").alias("Sample_Value"),
    )
    workbooks = found.filter(F.col("format") == "xlsx").select(
        F.col("path").alias("Source_File"),
        F.lit(None).cast("string").alias("Source_Column"),
        F.lit("UNMAPPED").alias("Target_SSOT_Field"),
        F.lit("unsupported").alias("Data_Type"),
        F.lit(None).cast("string").alias("Sample_Value"),
    )
    return columns.unionByName(errors).unionByName(workbooks)


def _expected(headers) -> Column:
    return F.array(*[F.lit(h) for h, _ in headers])


def checked_headers(files: DataFrame) -> DataFrame:
    """Adds to each file of :func:`file_headers` its feed, the expected columns it lacks, the
    columns that staging doesn't know, and whether it is accepted."""
    h = F.col("header")
    feed = (
        F.when(F.array_contains(h, CLOUD_KEY_HEADER), F.lit(CLOUD))
        .when(F.array_contains(h, ONPREM_KEY_HEADER), F.lit(ONPREM))
    )
    none = F.array().cast("array<string>")
    expected = F.when(F.col("feed") == CLOUD, _expected(CLOUD_HEADERS)).otherwise(
        _expected(ONPREM_HEADERS)
    )
    known = F.col("feed").isNotNull()
    return (
        files.withColumn("feed", feed)
        .withColumns({
            "missing_columns": F.when(
                known, F.array_sort(F.array_except(expected, h))).otherwise(none),
            "unknown_columns": F.when(
                known, F.array_sort(F.array_except(h, expected))).otherwise(none),
        })
        .withColumn("status", F.when(~known | (F.size("unknown_columns") > 0), F.lit("rejected"))
                    .otherwise(F.lit("ok")))
    )


def validate_export_headers(landing: DataFrame) -> DataFrame:
    """Header check of each readable CSV: its feed, the expected columns it lacks and the
    columns it has that staging does not know; a file with an unknown column, or whose feed
    cannot be told, is rejected."""
    return checked_headers(file_headers(landing)).select(
        "path", "feed", "missing_columns", "unknown_columns", "status"
    )


STAGED_LANDING_COLUMNS = (
    "device_id", "device_name", "compliance", "os", "os_version", "primary_user_email",
    "last_check_in", "model", "manufacturer", "azure_ad_device_id", "name", "primary_users",
    "currently_logged_on_user", "client_activity", "last_online_time", "operating_system",
    "operating_system_build", "resource_id", "serial_number",
)


def stage_landing_exports(landing: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every data record of the accepted files in the staging shape, columns bound by header
    name whatever their order; absent headers and the other feed's columns are NULL.  ``keep``
    adds columns of the file, such as ``modified_at``."""
    ok = checked_headers(file_headers(landing)).filter(F.col("status") == "ok")
    recs = file_records(ok)
    h = F.col("header")

    def value_of(header: str) -> Column:
        pos = F.array_position(h, header)
        return cell_value(F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int"))))

    cols = {}
    for header, col in CLOUD_HEADERS:
        cols.setdefault(col, {})[CLOUD] = value_of(header)
    for header, col in ONPREM_HEADERS:
        cols.setdefault(col, {})[ONPREM] = value_of(header)

    out = []
    for col in STAGED_LANDING_COLUMNS:
        by_feed = cols[col]
        expr = None
        for feed, v in by_feed.items():
            expr = (F.when(F.col("feed") == feed, v) if expr is None
                    else expr.when(F.col("feed") == feed, v))
        if col == "resource_id":
            expr = parse_resource_id(expr)
        out.append(expr.alias(col))
    return recs.select("path", "record_no", "feed", *keep, *out)
