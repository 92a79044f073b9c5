"""Staging: one night's export rows with missing-value tokens turned into NULL.

Staging never trims, cases or parses text, except the on-prem resource id, which becomes an
integer when its text is only digits (optionally followed by '.0') and fits 32 bits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.text import null_tokens
from fleetrecon.spec import FeedSpec, ONPREM, MISSING_TOKENS

LINEAGE_COLUMNS = ("source_file", "row_in_file", "snapshot_date", "landed_at")


def parse_resource_id(c: Column | str) -> Column:
    """Integer of a resource id text of digits with an optional '.0'; NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, r"^([0-9]+)(\.0)?\z", 1)
    return F.when(digits != F.lit(""), digits).try_cast("int")


def staged_values(df: DataFrame, feed: FeedSpec, tokens=MISSING_TOKENS) -> DataFrame:
    """Lineage columns plus the feed's text columns with tokens as NULL (typed resource id)."""
    cols = [F.col(c) for c in LINEAGE_COLUMNS if c in df.columns]
    for c in feed.text_columns:
        if feed.name == ONPREM and c == "resource_id":
            cols.append(parse_resource_id(c).alias(c))
        else:
            cols.append(null_tokens(c, tokens).alias(c))
    return df.select(*cols)


def staging_night(df: DataFrame, night: dt.date) -> dt.date | None:
    """The night whose rows make up staging for ``night``: ``night`` itself when the feed has
    rows for it, else the feed's latest earlier night (None if there is none).  Reads only the
    snapshot_date column, with the bound pushed to the scan."""
    return (
        df.filter(F.col("snapshot_date") <= F.lit(night))
        .agg(F.max("snapshot_date"))
        .first()[0]
    )


def rows_of_night(df: DataFrame, night: dt.date | None) -> DataFrame:
    """Rows with snapshot_date = night; no rows when night is None."""
    if night is None:
        return df.filter(F.lit(False))
    return df.filter(F.col("snapshot_date") == F.lit(night))


def staged_for_night(df: DataFrame, feed: FeedSpec, night: dt.date) -> DataFrame:
    """Staged rows of a feed for a night, reusing its latest earlier night when it has none."""
    return staged_values(rows_of_night(df, staging_night(df, night)), feed)


def stage_export(
    df: DataFrame, feed: FeedSpec, night: dt.date, ingested_at: dt.datetime
) -> DataFrame:
    """The typed staging table of one feed for exactly ``night``: every export row of that night,
    exact repeats kept, tokens as NULL, stamped with the load time."""
    staged = staged_values(rows_of_night(df, night), feed)
    return staged.select(
        "source_file",
        "row_in_file",
        *feed.text_columns,
        F.lit(ingested_at).cast("timestamp_ntz").alias("ingested_at"),
    )


def conform_to_schema(df: DataFrame, schema) -> DataFrame:
    """Binds ``df`` to a table schema by column name: columns are cast to the declared types,
    absent columns become typed NULLs, and a column the schema does not know fails the load."""
    unknown = sorted(set(df.columns) - {f.name for f in schema.fields})
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
