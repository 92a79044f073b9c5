"""The device dimension: constraint checks, surrogate keys and the type-1 upsert.

The upsert is a full outer join of the night's unified rows with the current dimension on the
serial, computed into a new DataFrame; writing it to a new version folder is left to the caller
(see :mod:`fleetrecon.plans.versions`), so the version being read is never overwritten.  Versions are
bucketed by the serial, so the join moves the night's rows to the dimension and not the reverse.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.operators.sequence import number_rows
from fleetrecon.spec import DIMENSION_ATTRIBUTES, DIMENSION_COLUMNS, DIMENSION_WIDTHS, REQUIRED_COLUMNS, UNIQUE_COLUMNS

KEY = "ssot_serial_number"


def broken_rules(
    unified: DataFrame, widths: Sequence[tuple[str, int]] = DIMENSION_WIDTHS
) -> DataFrame:
    """Adds ``_rules``: the constraints a unified row breaks ('hostname_null', or
    'width_<column>' when a value has more characters (code points) than the column allows)."""
    checks = [F.when(F.col("ssot_hostname").isNull(), F.lit("hostname_null"))]
    checks += [
        F.when(F.length(F.col(c)) > F.lit(w), F.lit(f"width_{c}")) for c, w in widths
    ]
    return unified.withColumn("_rules", F.filter(F.array(*checks), lambda x: x.isNotNull()))


def constraint_violations(
    unified: DataFrame,
    widths: Sequence[tuple[str, int]] = DIMENSION_WIDTHS,
    keys: Sequence[str] = (KEY,),
) -> DataFrame:
    """One row per (keys, rule) broken."""
    return broken_rules(unified, widths).select(*keys, F.explode("_rules").alias("rule"))


def split_quarantine(unified: DataFrame) -> DataFrame:
    """The unified rows that break no constraint: a row-level filter, no join."""
    return broken_rules(unified).filter(F.size("_rules") == 0).drop("_rules")


def max_key(dim: DataFrame) -> DataFrame:
    """One-row frame holding the dimension's largest surrogate key, 0 when it is empty."""
    return dim.agg(F.coalesce(F.max("ssot_device_key"), F.lit(0)).cast("long").alias("k"))


def with_surrogate_keys(new_rows: DataFrame, dim: DataFrame) -> DataFrame:
    """Adds ssot_device_key to rows of serials new to the dimension: the i-th serial in
    ascending code-point order gets the current largest key + i.  Numbering is
    range-partitioned, so no single task sorts all new serials."""
    numbered = number_rows(new_rows, [F.col(KEY).asc()], out="_i")
    return numbered.withColumn(
        "ssot_device_key", (F.col("_i") + max_key(dim).scalar()).cast("long")
    ).drop("_i")


def assign_surrogate_keys(new_serials: DataFrame, dim: DataFrame) -> DataFrame:
    """(ssot_serial_number, ssot_device_key) for serials new to the dimension."""
    return with_surrogate_keys(new_serials.select(KEY), dim).select(KEY, "ssot_device_key")


def upsert_actions(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Every serial of the target or the source with its action ('updated', 'inserted',
    'untouched') and surrogate key."""
    s = source.select(KEY, F.lit(1).alias("_s"))
    known = dim.select(KEY, "ssot_device_key").join(s, KEY, "left").select(
        KEY,
        "ssot_device_key",
        F.when(F.col("_s").isNotNull(), F.lit("updated")).otherwise(F.lit("untouched")).alias(
            "action"
        ),
    )
    fresh = source.select(KEY).join(dim.select(KEY), KEY, "left_anti")
    inserted = assign_surrogate_keys(fresh, dim)
    return known.unionByName(inserted.withColumn("action", F.lit("inserted")))


def new_keys(dim: DataFrame, source: DataFrame, buckets: int | None = None) -> DataFrame:
    """(ssot_serial_number, ssot_device_key) for the source's serials that the dimension lacks.
    Only serials are read and moved; see :func:`upsert` for ``buckets``."""
    serials = _to_buckets(source.select(KEY), KEY, buckets)
    return assign_surrogate_keys(serials.join(dim.select(KEY), KEY, "left_anti"), dim)


def _to_buckets(df: DataFrame, key: str, buckets: int | None) -> DataFrame:
    """Deals rows as a table with this many buckets has them, so that a join need not move the table."""
    return df.repartition(buckets, key) if buckets else df


def upsert(
    dim: DataFrame, source: DataFrame, run_time: dt.datetime | Column, keys: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """The next version of the dimension.  Matched serials take all eleven attributes from the
    source, NULLs included, and the run time (one for all, or a column of the source); new serials are inserted with fresh keys; serials only
    in the dimension stay exactly as they were.

    ``keys`` are those of :func:`new_keys`, if they have been written already.  ``buckets`` is the
    number that the dimension has by its serial, if any; the source is then brought to them."""
    keys = new_keys(dim, source, buckets) if keys is None else keys
    s = source.join(keys, KEY, "left").select(
        F.col(KEY).alias("_serial"), F.col("ssot_device_key").alias("_key"),
        F.struct(*DIMENSION_ATTRIBUTES, F.lit(run_time).cast("timestamp_ntz").alias("modified_date")).alias("_new"),
    )
    s = _to_buckets(s, "_serial", buckets)
    j = dim.select(*DIMENSION_COLUMNS).join(s, F.col(KEY) == F.col("_serial"), "full_outer")
    from_source = F.col("_serial").isNotNull()
    new = {c: F.when(from_source, F.col("_new").getField(c)).otherwise(F.col(c))
           for c in (*DIMENSION_ATTRIBUTES, "modified_date")}
    new[KEY] = F.coalesce(KEY, "_serial")
    new["ssot_device_key"] = F.coalesce("ssot_device_key", "_key")
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in DIMENSION_COLUMNS])


TABLE_RULES = (
    *[f"null_{c}" for c in REQUIRED_COLUMNS], *[f"repeated_{c}" for c in UNIQUE_COLUMNS],
    *[f"width_{c}" for c, _ in DIMENSION_WIDTHS],
)


def table_faults(dim: DataFrame) -> DataFrame:
    """(ssot_device_key, ssot_serial_number, rule) for every row and rule of TABLE_RULES that it
    breaks.  A repeated value counts for every row that holds it; NULLs are no repeats."""
    checks = [F.when(F.col(c).isNull(), f"null_{c}") for c in REQUIRED_COLUMNS]
    checks += [F.when(F.length(c) > w, f"width_{c}") for c, w in DIMENSION_WIDTHS]
    faults = dim.select(*UNIQUE_COLUMNS, F.explode(F.array_compact(F.array(*checks))).alias("rule"))
    for c in UNIQUE_COLUMNS:
        repeated = dim.groupBy(c).count().filter(F.col(c).isNotNull() & (F.col("count") > 1))
        rows = dim.select(*UNIQUE_COLUMNS).join(repeated, c, "left_semi")
        faults = faults.unionByName(rows.withColumn("rule", F.lit(f"repeated_{c}")))
    return faults


class InvalidDimension(ValueError):
    """The dimension breaks a rule of its table definition, so it can't be updated."""


def require_valid(dim: DataFrame) -> None:
    """Refuses a dimension that has :func:`table_faults`, naming some of the rows."""
    found = table_faults(dim).limit(5).collect()
    if found:
        rows = "; ".join(f"{r.rule}: key {r.ssot_device_key}, serial {r.ssot_serial_number}" for r in found)
        raise InvalidDimension(f"not updated, as the dimension breaks its rules ({rows})")


def attribute_changes(dim: DataFrame, source: DataFrame) -> DataFrame:
    """Change log of an upsert: one row per (matched serial, attribute) whose value the merge
    changes.  NULL against a value is a change, NULL against NULL is not; values as text."""
    s = source.select(KEY, *[F.col(c).alias(f"n__{c}") for c in DIMENSION_ATTRIBUTES])
    j = dim.select(KEY, "ssot_device_key", *DIMENSION_ATTRIBUTES).join(s, KEY)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("old_value"),
                F.col(f"n__{c}").cast("string").alias("new_value"),
            )
            for c in DIMENSION_ATTRIBUTES
        ]
    )
    return (
        j.select(KEY, "ssot_device_key", F.explode(entries).alias("e"))
        .select(KEY, "ssot_device_key", "e.*")
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
