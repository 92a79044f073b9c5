"""Random samples that are the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def first_by_hash(rows: DataFrame, hashed: Column, n: int, *then: Column | str) -> DataFrame:
    """The ``n`` rows with the smallest 64-bit hashes, all if there are fewer.

    A sort with a limit sends ``n`` rows of every partition to one place.  Hashes are spread evenly,
    so in a large table only the lowest ones, about twice as many as needed, are sorted at all.  If
    that leaves too few, because many rows have the same hash, all rows are sorted."""
    enough, total = 2 * n + 1000, rows.count()
    if total > enough:
        lowest = rows.filter(hashed < 2**64 * enough // total - 2**63)
        rows = lowest if lowest.count() >= n else rows
    return rows.orderBy(hashed, *then).limit(n)
