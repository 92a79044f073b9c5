"""Merging the feeds: priority coalesce of winners, map-driven merge and the offline matcher."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.labels import management_state
from fleetrecon.spec import CLOUD, ONPREM, OFFLINE_STATES, UNIFIED_COLUMNS, UNIFIED_RULES


def _prefixed(df: DataFrame, feed: str, key: str, groups: Sequence[str]) -> DataFrame:
    return df.select(
        *groups,
        F.col(key).alias("_key"),
        *[F.col(c).alias(f"{feed}__{c}") for c in df.columns if c != key and c not in groups],
        F.lit(1).alias(f"{feed}__present"),
    )


def unify_winners(
    winners: Mapping[str, DataFrame],
    rules: Sequence[tuple[str, Sequence[tuple[str, str]]]] = UNIFIED_RULES,
    key: str = "serial_key",
    groups: Sequence[str] = (),
) -> DataFrame:
    """One row per key (within ``groups``, e.g. per night) that has a winner in either feed.
    Each target takes the first non-NULL staged value in rule order (space-only text is a
    value).  Presence flags say which feeds hold the key.  Both inputs have one row per key,
    so the full outer join has no fan-out."""
    groups = list(groups)
    c = _prefixed(winners[CLOUD], CLOUD, key, groups)
    p = _prefixed(winners[ONPREM], ONPREM, key, groups)
    j = c.join(p, [*groups, "_key"], "full_outer")
    out = [*groups, F.col("_key").alias("ssot_serial_number")]
    for target, sources in rules:
        vals = [F.col(f"{feed}__{col}") for feed, col in sources]
        out.append((F.coalesce(*vals) if len(vals) > 1 else vals[0]).alias(target))
    out.append(F.coalesce(F.col(f"{ONPREM}__present"), F.lit(0)).alias("in_sccm"))
    out.append(F.coalesce(F.col(f"{CLOUD}__present"), F.lit(0)).alias("in_intune"))
    covered = {t for t, _ in rules}
    for target in UNIFIED_COLUMNS:
        if target not in covered and target not in ("ssot_serial_number", "in_sccm", "in_intune"):
            kind = "int" if target == "sccm_resource_id" else "string"
            out.append(F.lit(None).cast(kind).alias(target))
    more = [target for target, _ in rules if target not in UNIFIED_COLUMNS]
    return j.select(*out).select(
        *groups,
        *[F.col(c).cast("int").alias(c) if c == "sccm_resource_id" else F.col(c)
          for c in (*UNIFIED_COLUMNS, *more)],
    )


def rules_from_mapping(mapping_rows: Sequence, key_target: str = "ssot_serial_number"):
    """Turns field-map rows (source_system, source_column header, target_column, priority) into
    coalesce rules over staging columns.  The map is a small fixed table read on the driver."""
    from fleetrecon.spec import FEED_SPECS

    header_to_col = {
        feed: dict(spec.headers) for feed, spec in FEED_SPECS.items()
    }
    by_target: dict[str, list[tuple[int, str, str]]] = {}
    for r in mapping_rows:
        if r["target_column"] is None or r["target_column"] == key_target:
            continue
        col = header_to_col[r["source_system"]][r["source_column"]]
        prio = r["priority"] if r["priority"] is not None else 1 << 30
        by_target.setdefault(r["target_column"], []).append(
            (prio, r["source_system"], r["source_column"], col)
        )
    return tuple(
        (target, tuple((feed, col) for _, feed, _, col in sorted(srcs)))
        for target, srcs in by_target.items()
    )


BAND_ROWS = 512  # rows of a key that meet as many of the other side at once
ROWS_IN_TASK = 2_000_000  # of the match table


def outer_match(
    cloud: DataFrame,
    onprem: DataFrame,
    key: str = "match_key",
    labels=OFFLINE_STATES,
    sort: bool = False,
) -> DataFrame:
    """The offline matcher: every on-prem row pairs with every cloud row of an equal non-NULL
    key (m x n rows), and unpaired rows appear alone.

    A placeholder serial has few bytes of rows but a great many pairs, so neither its size nor a hash
    of the key spreads the work.  The rows of a key are therefore dealt into bands of about BAND_ROWS
    on each side, and every two bands meet on their own, in any task.  The number of tasks follows
    from the rows that the match will have.  The pairs of a cloud row stay together, which lets
    column and text files hold them in little space."""
    c = cloud.select(
        F.col(key).alias("_key"),
        F.col("device_name").alias("c_host"),
        F.col("os").alias("c_os"),
        F.col("primary_user_email").alias("c_user"),
    )
    p = onprem.select(
        F.col(key).alias("_key"),
        F.col("name").alias("p_host"),
        F.col("operating_system").alias("p_os"),
        F.col("primary_users").alias("p_user"),
    )
    n_rows = outer_match_counts(cloud, onprem, key).agg(F.sum("n_rows")).first()[0] or 0
    tasks = n_rows // ROWS_IN_TASK + 1
    bands = c.groupBy("_key").agg(_bands().alias("c_bands")).join(
        p.groupBy("_key").agg(_bands().alias("p_bands")), "_key"
    )
    c, p = (
        side.withColumn("_row", F.monotonically_increasing_id()).join(bands, "_key", "left") for side in (c, p)
    )
    tile = ["_key", "c_band", "p_band"]
    c_tiles = _in_tiles(c, "c_band", "p_band").repartition(tasks, *tile)
    p_tiles = _in_tiles(p, "p_band", "c_band").repartition(tasks, *tile)
    both = c_tiles.join(p_tiles.hint("merge"), tile).withColumns({"in_sccm": F.lit(1), "in_intune": F.lit(1)})
    p_only = p.filter(F.col("c_bands").isNull()).withColumns({"in_sccm": F.lit(1), "in_intune": F.lit(0)})
    c_only = c.filter(F.col("c_bands").isNull()).withColumns({"in_sccm": F.lit(0), "in_intune": F.lit(1)})
    columns = ["_key", "c_host", "c_os", "c_user", "p_host", "p_os", "p_user", "in_sccm", "in_intune"]
    rows = both.select(columns)
    for alone in (p_only, c_only):
        rows = rows.unionByName(alone.select(*[c for c in columns if c in alone.columns]), allowMissingColumns=True)
    out = rows.select(
        F.col("_key").alias("ssot_serial_number"),
        F.coalesce("c_host", "p_host").alias("ssot_hostname"),
        F.coalesce("c_os", "p_os").alias("ssot_os_name"),
        F.coalesce("c_user", "p_user").alias("ssot_primary_user"),
        "in_sccm",
        "in_intune",
        management_state("in_sccm", "in_intune", labels).alias("match_status"),
    )
    # Sorting by serial (range-partitioned) is optional: it only orders the written file.
    return out.orderBy("ssot_serial_number") if sort else out


def _bands() -> Column:
    return F.ceil(F.count(F.lit(1)) / BAND_ROWS)


def _in_tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
    """Matched rows, each in one band of its own side and once for every band of the other."""
    return rows.filter(F.col(f"{own}s").isNotNull()).withColumns({
        own: F.col("_row") % F.col(f"{own}s"),
        other: F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)),
    }).drop("_row", "c_bands", "p_bands")


def match_by_key(
    cloud: DataFrame, onprem: DataFrame, key: str = "match_key", labels=OFFLINE_STATES
) -> DataFrame:
    """:func:`outer_match` with one row per key, so the output grows with the keys and not with
    the pairs of a shared one: the rows on each side, the match status and the merged fields.

    Each side is stood for by one whole row, the last by host name, system and user; one with a
    host name goes before one without.  Missing keys match nothing and give one row per side."""
    c = cloud.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_c"), F.max(F.struct("device_name", "os", "primary_user_email")).alias("c")
    )
    p = onprem.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_p"), F.max(F.struct("name", "operating_system", "primary_users")).alias("p")
    )
    present = {"in_sccm": F.col("_p").isNotNull().cast("int"), "in_intune": F.col("_c").isNotNull().cast("int")}
    return p.join(c, "_key", "full_outer").withColumns(present).select(
        F.col("_key").alias("ssot_serial_number"),
        F.coalesce("c.device_name", "p.name").alias("ssot_hostname"),
        F.coalesce("c.os", "p.operating_system").alias("ssot_os_name"),
        F.coalesce("c.primary_user_email", "p.primary_users").alias("ssot_primary_user"),
        F.coalesce("_p", F.lit(0)).alias("n_sccm"), F.coalesce("_c", F.lit(0)).alias("n_intune"),
        management_state("in_sccm", "in_intune", labels).alias("match_status"),
    )


def outer_match_counts(cloud: DataFrame, onprem: DataFrame, key: str = "match_key") -> DataFrame:
    """Rows per match status of :func:`outer_match` without building the pairs: a key with m
    on-prem and n cloud rows adds m x n paired rows, or m (or n) unpaired ones."""
    pc = onprem.groupBy(key).agg(F.count(F.lit(1)).alias("m"))
    cc = cloud.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    j = pc.join(cc, key, "full_outer").select(
        key, F.coalesce("m", F.lit(0)).alias("m"), F.coalesce("n", F.lit(0)).alias("n")
    )
    matched = F.col(key).isNotNull() & (F.col("m") > 0) & (F.col("n") > 0)
    per_key = j.select(
        F.when(matched, F.col("m") * F.col("n")).otherwise(0).alias("Co-Managed"),
        F.when(~matched, F.col("m")).otherwise(0).alias("SCCM-Only"),
        F.when(~matched, F.col("n")).otherwise(0).alias("Intune-Only"),
    )
    totals = per_key.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in per_key.columns])
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("match_status"), F.col(f"`{c}`").alias("n_rows"))
                    for c in per_key.columns
                ]
            )
        ).alias("s")
    ).select("s.*")
    return stacked.filter(F.col("n_rows") > 0)
