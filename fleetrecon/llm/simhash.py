"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Each text gets a 64-bit fingerprint from its word shingles; texts that share most shingles get
fingerprints that differ in few bits.  All pairs of different fingerprints within the given
distance are found by comparing them tile by tile: exclusive-or, then a count of the bits.  Two
fingerprints with n and m bits set differ in at least |n - m| bits, so tiles hold fingerprints of
one bit count and pairs of tiles whose counts are too far apart are never made.

Copies cost little: equal fingerprints are compared once, and a pair of tiles returns the links
that connect its groups, at most one for each fingerprint, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetrecon.llm.words import words_of
from fleetrecon.operators.components import component_roots
from fleetrecon.plans import versions

BITS = 64
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16  # bounds the memory a long text takes
TILE_ROWS = (2048, 1 << 17)  # smallest and largest tile aimed at
PAIRS_IN_TASK = 8  # pairs of tiles
STRIP = 128  # fingerprints compared with a tile at once


def fingerprint(text: str | None, width: int) -> int:
    """The fingerprint of a text: bit b is set if more than half of its shingles' hashes set it.

    Shingles are ``width`` consecutive lower-cased words, repeats included; a shorter text is one
    shingle, and a text without words has fingerprint 0."""
    words = words_of(text, lower=True)
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = words[at : at + SHINGLES_AT_ONCE + width - 1]
        columns = [part[i:] for i in range(min(width, len(words)))]
        shingles = map(b" ".join, zip(*columns, strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprint_column(text: str, width: int) -> Column:
    """The fingerprint as a signed 64-bit column; NULL texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(x, width) for x in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def connect(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n - 1 linked by the pairs (i, j): the smallest node each is connected to."""
    low = np.arange(n)
    while True:
        a, b = low[i], low[j]
        if (a == b).all():
            return low
        np.minimum.at(low, np.maximum(a, b), np.minimum(a, b))
        while (low[low] != low).any():
            low = low[low]


def close_pairs(
    a: np.ndarray, b: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of the pairs of ``a`` and ``b`` that differ in at most ``max_distance`` bits.

    Inside the tiles the bound on bit counts is used once more, on the lower half of the bits:
    both are sorted by it, and a strip of ``a`` meets only the part of ``b`` within reach."""
    half = np.uint64(0xFFFFFFFF)
    count_a, count_b = np.bitwise_count(a & half), np.bitwise_count(b & half)
    order_a, order_b = np.argsort(count_a, kind="stable"), np.argsort(count_b, kind="stable")
    count_a, count_b = count_a[order_a].astype(int), count_b[order_b].astype(int)
    for at in range(0, len(a), STRIP):
        rows = order_a[at : at + STRIP]
        counts = count_a[at : at + STRIP]
        first = np.searchsorted(count_b, counts[0] - max_distance)
        last = np.searchsorted(count_b, counts[-1] + max_distance, side="right")
        for k in range(first, last, 8 * STRIP):
            columns = order_b[k : min(last, k + 8 * STRIP)]
            apart = np.bitwise_count(a[rows, None] ^ b[None, columns])
            x, y = np.nonzero(apart <= max_distance)
            if len(x):
                yield rows[x], columns[y]


def _link_tiles(max_distance: int):
    def links(pair: pd.DataFrame) -> pd.DataFrame:
        prints = [np.frombuffer(x, np.uint64) for x in pair["prints"]]
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in pair["ids"]])
        other = len(prints[0]) if len(prints) == 2 else 0  # a tile alone meets itself
        low = np.arange(len(ids))
        i, j, waiting = [], [], 0
        for x, y in close_pairs(prints[0], prints[-1], max_distance):
            i.append(x)
            j.append(y + other)
            waiting += len(x)
            if waiting > 1 << 20:
                i, j = [np.concatenate([*i, np.arange(len(ids))])], [np.concatenate([*j, low])]
                low, i, j, waiting = connect(i[0], j[0], len(ids)), [], [], 0
        i, j = np.concatenate([*i, np.arange(len(ids))]), np.concatenate([*j, low])
        low = connect(i, j, len(ids))
        linked = low != np.arange(len(ids))
        return pd.DataFrame({"a": ids[linked], "b": ids[low[linked]]})

    return links


def _pack(tile: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "tile": tile["tile"].iloc[:1], "ones": tile["ones"].iloc[:1],
        "prints": [tile["print"].to_numpy(np.int64).tobytes()],
        "ids": [tile["id"].to_numpy(np.int64).tobytes()],
    })


def close_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links between the ids of different fingerprints, such that two ids are connected
    exactly if steps of at most ``max_distance`` bits lead from one to the other.

    ``prints`` has one row per fingerprint: ``print`` and ``id``, both long and not NULL."""
    counted = prints.withColumn("ones", F.bit_count("print"))
    n_by_ones = dict(map(tuple, counted.groupBy("ones").count().collect()))  # 65 rows at most
    total = sum(n_by_ones.values())
    tile_rows = min(max(total // 64, TILE_ROWS[0]), TILE_ROWS[1])
    tiles = [-(-n_by_ones.get(k, 0) // tile_rows) for k in range(BITS + 1)]
    first = [sum(tiles[:k]) for k in range(BITS + 2)]
    low = [first[max(0, k - max_distance)] for k in range(BITS + 1)]
    high = [first[min(BITS, k + max_distance) + 1] - 1 for k in range(BITS + 1)]
    n_pairs = sum(n * (hi - lo + 1) for n, lo, hi in zip(tiles, low, high, strict=True)) // 2

    def by_ones(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("ones") + 1)

    part = F.pmod(F.xxhash64("print"), F.greatest(by_ones(tiles), F.lit(1))).cast("int")
    packed = (
        counted.withColumn("tile", by_ones(first[:-1]) + part)
        .groupBy("tile", "ones")
        .applyInPandas(_pack, "tile int, ones int, prints binary, ids binary")
    )
    met = packed.withColumn("met", F.explode(F.sequence(by_ones(low), by_ones(high))))
    # The number of tasks follows the comparisons to be made, not the few bytes they read.
    pairs = met.select(
        F.least("tile", "met").alias("low"), F.greatest("tile", "met").alias("high"),
        "prints", "ids",
    ).repartition(n_pairs // PAIRS_IN_TASK + 1, "low", "high")
    return pairs.groupBy("low", "high").applyInPandas(_link_tiles(max_distance), "a long, b long")


def simhash_groups(
    docs: DataFrame, run_dir: str, doc_id: str = "doc_id", text: str = "text",
    width: int = 4, max_distance: int = 4,
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest id of the documents that it is linked to, over any number of steps, or its own.

    Fingerprints of at most ``max_distance`` different bits are linked.  Texts without words all
    have fingerprint 0 and are linked like any others.  Repeated rows come back repeated.  A row
    whose id is NULL takes its component from equal fingerprints, else NULL."""
    prints = versions.write_table(
        docs.select(
            F.col(doc_id).cast("long").alias("doc_id"),
            fingerprint_column(text, width).alias("fingerprint"),
        ),
        f"{run_dir}/fingerprints",
    )
    firsts = versions.write_table(
        prints.filter(F.col("doc_id").isNotNull())
        .groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
        f"{run_dir}/distinct",
    )
    links = close_fingerprints(firsts.withColumnRenamed("fingerprint", "print"), max_distance)
    roots = component_roots(links, f"{run_dir}/components")
    components = firsts.join(roots, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    return prints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )
