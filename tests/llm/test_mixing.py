"""The mix against a plain loop: targets by sharing again and again, words taken in total."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetrecon.llm import mixing
from fleetrecon.llm.words import word_count, words_of
from tests.llm.rows import documents, odd_documents


def shared_targets(sizes: dict, weights, most: float) -> dict:
    order = sorted((s for s in sizes if s is not None), key=str) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full: dict = {}
    while True:
        free = [s for s in order if s not in full]
        left = sum(sizes.values()) - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("weights", [(1, 2, 3), (1, 50, 1)])
def test_mix_meets_shared_targets(spark, run_dir, weights):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs, word_count("text"), F.col("source"), run_dir, weights)
    rows = mixed.select("doc.doc_id", "doc.source", "doc.text", "size", "source_size", "target",
                        "taken").collect()
    assert sorted(r.doc_id for r in rows) == sorted(r[0] for r in odd_documents())
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len(words_of(r.text)) and 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    want = shared_targets(sizes, weights, 3)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    for s in sizes:
        assert taken[s] == round(want[s])


def test_same_rows_give_the_same_mix(spark, run_dir):
    def mix(n, part):
        docs = documents(spark).repartition(n)
        rows = mixing.mix_sources(docs, word_count("text"), F.col("source"), f"{run_dir}/{part}")
        return sorted(rows.select("doc.doc_id", "taken").collect())

    assert mix(1, "a") == mix(5, "b")


def test_repeated_documents_keep_their_columns(spark, run_dir):
    docs = documents(spark)
    mixed = mixing.mix_sources(docs, word_count("text"), F.col("source"), run_dir)
    out = mixing.repeat_documents(mixed)
    assert out.schema == docs.schema
    known = set(odd_documents())
    assert all(tuple(r) in known for r in out.collect())


def test_empty_table(spark, run_dir):
    docs = documents(spark, [])
    mixed = mixing.mix_sources(docs, word_count("text"), F.col("source"), run_dir)
    assert mixed.count() == 0 and mixing.repeat_documents(mixed).count() == 0


def test_columns_of_any_kind_and_name(spark, run_dir):
    docs = documents(spark).withColumns({"a.b": F.lit(1), "tags": F.create_map(F.lit("k"), F.col("doc_id"))})
    mixed = mixing.mix_sources(docs, word_count("text"), F.col("source"), run_dir)
    out = mixing.repeat_documents(mixed)
    assert out.columns == docs.columns and out.count() > 0


def test_copies_do_not_stand_together(spark, run_dir):
    """Three copies of each of 400 made-up documents: neighbours are copies about as often as chance has it."""
    rows = [(i, f"words of {i}", None, "a", 0, None, 0) for i in range(400)]
    rows += [(i, "much more text " * 40, None, "b", 0, None, 0) for i in range(400, 800)]
    mixed = mixing.mix_sources(
        documents(spark, rows), word_count("text"), F.col("source"), run_dir, weights=(1000, 1)
    )
    ids = [r.doc_id for r in mixing.repeat_documents(mixed).collect()]
    assert all(ids.count(i) == 3 for i in range(400))
    assert sum(a == b for a, b in zip(ids, ids[1:], strict=False)) < 10
    kinds = [i < 400 for i in ids]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    assert changes > 0.7 * 2 * kinds.count(True) * kinds.count(False) / len(ids)
