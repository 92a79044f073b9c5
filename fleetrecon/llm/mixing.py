"""Mixing sources to target weights.

Every source gets a word budget.  The documents of a source are put in a random but repeatable
order (a hash of the row), the words before each document are counted, and the source is cut
exactly where its budget ends; a budget larger than the source takes whole epochs first.

The order needs no global sort.  The hash is uniform, so its leading bits split every source,
however large, into ranges of about equal size, more of them for larger sources.  A small table holds the words of each range; a
running sum over it gives what lies before a range, and a running sum inside the range the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetrecon.operators.sequence import number_rows
from fleetrecon.plans import versions

RANGE_WORDS = 4_000_000  # about as many in a range of the largest source
RANGE_BITS = 12  # of the hash at least, which makes 4096 ranges


def source_targets(
    sizes: DataFrame, run_dir: str, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source``, ``source_size``, ``target``.

    Sources in code-point order, NULL last, take the weights in turn, over and over.  They share
    the sum of all sizes by weight, but no source gets more than ``max_epochs`` times its own
    size; what it can't take is shared again among the others.

    The shares are ``weight * level``.  A level that fills a source raises the level of those
    that are left, so the loop below ends once a pass fills no further source; each pass is one
    aggregation over the table of sources."""
    ordered = number_rows(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        [F.col("source").asc_nulls_last()], out="place",
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = versions.write_table(
        ordered.select(
            "source", "source_size",
            F.element_at(cycle, ((F.col("place") - 1) % len(weights) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * F.lit(float(max_epochs))).alias("most"),
        ),
        f"{run_dir}/sources",
    )
    level, full = 0.0, -1
    while True:
        is_full = F.col("most") < F.col("weight") * F.lit(level)
        total, taken, free, n = sources.agg(
            F.sum("source_size"), F.sum(F.when(is_full, F.col("most"))),
            F.sum(F.when(~is_full, F.col("weight"))), F.count_if(is_full),
        ).first()
        if n == full or not free:
            break
        full, level = n, ((total or 0) - (taken or 0.0)) / free
    return sources.select(
        "source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target")
    )


def mix_sources(
    rows: DataFrame,
    size: Column,
    source: Column,
    run_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Decides how many words of each row the mix takes.

    Returns one row per input row: ``doc`` (a struct of all columns of ``rows``, whatever their
    names), ``size``, ``source_size``, ``target``, ``place``, the words before the row in the random
    order of its source, and ``taken``, the words taken with repeats counted.  The ``taken`` of a source add up to its target, rounded to a whole word; no row is
    taken more than ``max_epochs`` times.  Rows of size 0 and sources without words take 0; a
    NULL source is a source of its own.  Rows that are equal in every column may swap places.
    The same rows and ``seed`` give the same mix."""
    rows = rows.select(
        F.struct("*").alias("doc"), size.cast("long").alias("size"), source.alias("source"),
        F.xxhash64(F.lit(seed), F.to_json(F.struct("*"))).alias("key"),  # columns of any kind
    )
    targets = versions.write_table(
        source_targets(rows.select("source", "size"), run_dir, weights, max_epochs)
        .withColumn("source_no", F.monotonically_increasing_id()),
        f"{run_dir}/targets",
    ).withColumnRenamed("source", "named")
    largest = targets.agg(F.max("source_size")).first()[0] or 0
    bits = max(RANGE_BITS, math.ceil(math.log2(largest / RANGE_WORDS + 1)))
    placed = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("named")))
        .drop("named", "source")
        .withColumn("range", F.shiftrightunsigned("key", 64 - bits))
    )
    before = Window.partitionBy("source_no").orderBy("range")
    ranges = (
        placed.groupBy("source_no", "range").agg(F.sum("size").alias("words"))
        .select("source_no", "range", (F.sum("words").over(before) - F.col("words")).alias("start"))
    )
    inside = Window.partitionBy("source_no", "range").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    start = F.col("start") + F.sum("size").over(inside) - F.col("size")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    left = budget - whole * F.col("source_size") - start
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))
    return placed.join(ranges, ["source_no", "range"]).select(
        "doc", "size", "source_size", "target", start.alias("place"), taken.cast("long").alias("taken")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as it is taken, with their own columns.

    Documents stay whole: the one that its source's budget cuts is given if at least half of its
    words were taken.  Those without words are left out.  The rows come in a random order, the same
    in every run, so that the copies of a document and the documents of a source don't stand together."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (
        mixed.filter((F.col("size") > 0) & (copies > 0))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .select("doc", F.xxhash64("place", "source_size", "target", "copy").alias("order"))
        .repartition("order").sortWithinPartitions("order")
        .select("doc.*")
    )
