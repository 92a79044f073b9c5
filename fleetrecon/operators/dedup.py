"""Latest row per match key, and the full ranking of duplicates.

The winner of a key is found with a grouped ``max_by`` instead of a window: the aggregation is
partial on the map side, so a placeholder serial shared by millions of rows is reduced per task
before the shuffle rather than sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.functions.recency import parse_recency
from fleetrecon.functions.text import serial_key
from fleetrecon.operators.sequence import number_rows
from fleetrecon.spec import FeedSpec

TIEBREAK = ("landed_at", "source_file", "row_in_file")


def keyed_rows(staged: DataFrame, feed: FeedSpec, distinct: bool = True) -> DataFrame:
    """Staged rows with a non-blank ``serial_key``; with ``distinct``, exact repeats once.

    Repeats are identical lines, so they never change which row wins a key; dropping them
    costs a shuffle and is only needed where rows are counted or ranked."""
    keyed = staged.withColumn("serial_key", serial_key(feed.key_column)).filter(
        F.col("serial_key").isNotNull()
    )
    return keyed.dropDuplicates(["source_file", "row_in_file"]) if distinct else keyed


def text_order(feed: FeedSpec) -> list[Column]:
    """Recency present first, then recency text descending by code point, then the latest
    landing, file and line."""
    r = F.col(feed.recency_column)
    return [r.isNotNull(), r, *[F.col(c) for c in TIEBREAK]]


def parsed_order(feed: FeedSpec) -> list[Column]:
    """Parsed recency present first, newest parsed time first, then the same tie-break."""
    t = parse_recency(feed.recency_column)
    return [t.isNotNull(), t, *[F.col(c) for c in TIEBREAK]]


def latest_per_key(
    keyed: DataFrame,
    order: Sequence[Column],
    payload: Sequence[str],
    key: str | Sequence[str] = "serial_key",
    extra: Sequence[Column] = (),
    count: bool = True,
) -> DataFrame:
    """One row per key: the payload columns of the row that is greatest under ``order``
    (compared left to right, descending), plus with ``count`` ``n_rows``, the number of rows
    of the key.  ``key`` is one column or several."""
    keys = [key] if isinstance(key, str) else list(key)
    order_struct = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    payload_struct = F.struct(*[F.col(c) for c in payload], *extra)
    aggs = [F.max_by(payload_struct, order_struct).alias("_w")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    win = keyed.groupBy(*keys).agg(*aggs)
    return win.select(*keys, "_w.*", *(["n_rows"] if count else []))


def rank_rows(keyed: DataFrame, order: Sequence[Column], key: str = "serial_key") -> DataFrame:
    """Every row with ``rank`` (1 is the winner) and ``n_rows`` within its key."""
    desc = [c.desc() for c in order]
    return number_rows(keyed, desc, groups=[key], out="rank", group_size="n_rows")
