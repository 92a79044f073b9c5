"""Exact top-k search by inner product, term at a time.

A dimension is a term.  A block of candidates is turned into postings: for each term, the
candidates with a weight other than zero.  A block of queries is sparse rows in the same terms.
Term by term, the weights of the queries are multiplied with the postings and added to a dense
array of scores; then every query's best are selected, and the selections of all blocks merged.
Nothing is skipped, so the result is exact, and vectors may be sparse or differ in length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_IN_BLOCK = 4096
QUERIES_IN_BLOCK = 4096
QUERIES_AT_ONCE = 64


def usable(vector: str) -> Column:
    """True for a vector without NULL and non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def quantized(vector: str, scale: int = 256) -> Column:
    """The components as integers: floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def postings(vectors: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(term, rows, weights) for each dimension with a weight other than zero.

    A term that a quarter of all rows use, or more, comes with every row, zeros included: adding to
    whole rows of scores is much faster than to picked ones."""
    lengths = vectors.map(len).to_numpy(int)
    weights = np.concatenate([np.asarray(v, np.int64) for v in vectors] or [np.zeros(0, np.int64)])
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = weights != 0
    order = np.argsort(terms[used], kind="stable")
    terms, rows, weights = (x[used][order] for x in (terms, rows, weights))
    cuts = np.flatnonzero(np.diff(terms)) + 1
    for t, r, w in zip(*(np.split(x, cuts) for x in (terms, rows, weights)), strict=True):
        if 4 * len(t) >= len(lengths) and len(t):
            every = np.zeros(len(lengths), np.int64)
            every[r] = w
            yield int(t[0]), np.arange(len(lengths)), every
        elif len(t):
            yield int(t[0]), r, w


def best_in_block(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        candidates = candidates.sort_values("vec_id", kind="stable")
        ids, by_term = candidates["vec_id"].to_numpy(), list(postings(candidates["vector"]))
        different, first = np.unique(ids, return_index=True)
        for at in range(0, len(queries) if len(ids) else 0, QUERIES_AT_ONCE):
            part = queries.iloc[at : at + QUERIES_AT_ONCE]
            query_ids = part["vec_id"].to_numpy()
            scores = np.zeros((len(part), len(ids)), np.int64)
            weights = {term: (rows, w) for term, rows, w in postings(part["vector"])}
            for term, columns, posted in by_term:
                if term in weights:
                    rows, w = weights[term]
                    if len(columns) == len(ids) and len(rows) == len(part):
                        scores += w[:, None] * posted
                    else:
                        scores[np.ix_(rows, columns)] += w[:, None] * posted
            if len(different) < len(ids):  # an id with several vectors counts with its best
                scores = np.maximum.reduceat(scores, first, axis=1)
            others = query_ids[:, None] != different
            lowest = np.iinfo(np.int64).min
            ranked = np.where(others, scores, lowest)
            limit = np.partition(ranked, max(0, len(different) - k), axis=1)[:, [max(0, len(different) - k)]]
            # All above the k-th score, and of those equal to it the first ones by vec_id.
            tied = (ranked == limit) & others
            above = (ranked > limit) & others
            room = k - above.sum(axis=1, keepdims=True)
            row, column = np.nonzero(above | (tied & (np.cumsum(tied, axis=1) <= room)))
            found.append(pd.DataFrame({
                "query_id": query_ids[row], "vec_id": different[column], "score": scores[row, column],
            }))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64"
        )

    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query, fewer if there are
    fewer: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.  Ties go to the smaller id, and
    a query never finds the candidates that carry its own id.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); rows with a NULL in either
    take no part.  Scores must fit 64 bits.  Missing components count as zero.  An id that occurs
    several times, in either table, stands for all of its vectors: the best pair gives the score.

    Each block of queries meets each block of candidates in a task of its own, with at most
    CANDIDATES_IN_BLOCK and QUERIES_IN_BLOCK rows expected; ids are hashed to blocks, so equal
    vectors don't gather."""

    def blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.select("vec_id", "vector").dropna()
        return rows, max(1, -(-rows.count() // size))

    queries, n_q = blocks(queries, QUERIES_IN_BLOCK)
    candidates, n_c = blocks(candidates, CANDIDATES_IN_BLOCK)
    block = F.xxhash64("vec_id")
    met_q = queries.withColumn("q", F.pmod(block, F.lit(n_q))).withColumn(
        "c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_c - 1).cast("long")))
    )
    met_c = candidates.withColumn("c", F.pmod(block, F.lit(n_c))).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_q - 1).cast("long")))
    )
    tasks = n_q * n_c
    found = (
        met_q.repartition(tasks, "q", "c").groupBy("q", "c")
        .cogroup(met_c.repartition(tasks, "q", "c").groupBy("q", "c"))
        .applyInPandas(best_in_block(k), "query_id long, vec_id long, score long")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
