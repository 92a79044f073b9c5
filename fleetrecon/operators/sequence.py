"""Distributed row numbering that survives hot groups.

``row_number() over (partition by g order by o)`` sends a whole group to one task, so a serial
shared by a third of all rows would land on one executor.  Instead the rows are range-partitioned
on (g, o), which splits a hot group over many partitions, and each row's number is its position
inside its partition plus the number of rows of its group in earlier partitions.  Those offsets
come from a small table with one row per (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.plans import versions

_POS_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
_BROADCAST_MAX_PARTITIONS = 1_000_000


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    out: str = "seq",
    group_size: str | None = None,
) -> DataFrame:
    """Adds ``out``: the 1-based position of each row within its group under ``order``.

    ``order`` must be a total order within a group (end it with a unique column), so that the
    numbering is deterministic.  Group columns must not be NULL.  With ``group_size`` set, the
    number of rows of the group is added under that name too.
    """
    groups = list(groups)
    ranked = df.orderBy(*[F.col(g) for g in groups], *order)
    ranked = ranked.withColumn("__seq_mid", F.monotonically_increasing_id())
    ranked = ranked.withColumn("__seq_pid", F.shiftright(F.col("__seq_mid"), _POS_BITS)).withColumn(
        "__seq_pos", F.col("__seq_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    # Positions and offsets must come from one run of the sort.
    versions.work_root(df.sparkSession)
    ranked = ranked.checkpoint(eager=True)
    stats = ranked.groupBy("__seq_pid", *groups).agg(
        F.min("__seq_pos").alias("__seq_first"), F.count(F.lit(1)).alias("__seq_n")
    )
    before = Window.partitionBy(*groups).orderBy("__seq_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stats = stats.withColumn("__seq_offset", F.coalesce(F.sum("__seq_n").over(before), F.lit(0)))
    if group_size:
        stats = stats.withColumn(group_size, F.sum("__seq_n").over(Window.partitionBy(*groups)))
    if not groups and ranked.rdd.getNumPartitions() <= _BROADCAST_MAX_PARTITIONS:
        # One row per partition: its size is the partition count, checked here.
        stats = F.broadcast(stats)
    joined = ranked.join(stats, ["__seq_pid", *groups])
    return joined.withColumn(
        out, F.col("__seq_pos") - F.col("__seq_first") + F.lit(1) + F.col("__seq_offset")
    ).drop("__seq_mid", "__seq_pid", "__seq_pos", "__seq_first", "__seq_n", "__seq_offset")
