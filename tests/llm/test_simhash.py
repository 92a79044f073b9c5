"""Fingerprints bit by bit, and groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

import corpus_pipeline
from fleetrecon.llm import simhash
from tests.llm.rows import documents, odd_documents, prose


def plain_fingerprint(text, width=4):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_of_odd_texts():
    texts = [r[1] for r in odd_documents()] + ["Mixed CASE Words Here now", "a b c", "a b c d"]
    for text in texts:
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_long_texts_are_taken_in_parts(monkeypatch):
    text = prose(9, 500)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 37)
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text)


def test_groups_equal_all_pairs(spark, run_dir):
    rng = random.Random(4)
    texts = [prose(i, 60) for i in range(12)]
    for base in texts[:4]:  # near copies, and copies of copies
        words = base.split()
        for _ in range(6):
            words = [*words]
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i, t, None, None, 0, None, 0) for i, t in enumerate(texts)]
    docs = documents(spark, [*odd_documents()[:-1], *[(r[0] + 1000, *r[1:]) for r in rows]])
    found = simhash.simhash_groups(docs, run_dir).collect()
    prints = {r.doc_id: r.fingerprint & (2**64 - 1) for r in found}
    assert prints == {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints, 4)
    assert len(set(plain_groups(prints, 4).values())) < len(prints)


def test_tiles_lose_no_pair(spark, monkeypatch):
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    near = [b ^ np.uint64(1 << int(k)) ^ np.uint64(1 << int(m)) for b in base
            for k, m in rng.integers(0, 64, (3, 2))]
    prints = np.unique(np.array([*base, *near, 0, 1, 2**64 - 1], np.uint64))
    monkeypatch.setattr(simhash, "TILE_ROWS", (5, 9))
    rows = [(int(p), i) for i, p in enumerate(prints.view(np.int64))]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "print long, id long"), 4)
    pairs = np.array(links.collect(), int).reshape(-1, 2)
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    i, j = np.nonzero(apart <= 4)
    want = simhash.connect(i, j, len(prints))
    assert (simhash.connect(pairs[:, 0], pairs[:, 1], len(prints)) == want).all()


def test_null_ids_and_empty_tables(spark, run_dir):
    row = (None, "some text", None, None, 0, None, 0)
    docs = documents(spark, [row, (3, "some text", None, None, 0, None, 0), (None, "alone here", *row[2:])])
    found = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs, run_dir).collect()}
    assert found == {(None, 3), (3, 3), (None, None)}
    assert simhash.simhash_groups(documents(spark, []), f"{run_dir}/none").count() == 0


def test_one_row_of_each_group_stays(spark):
    texts = [prose(i, 60) for i in range(4)]
    ids = [(7, 0), (7, 0), (3, 1), (5, 1), (None, 1), (None, 2), (None, 2), (9, 3)]
    rows = [(i, texts[k], None, "a", 0, None, k) for i, k in ids]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(spark, rows), "")
    assert sorted((r.target, r.doc_id) for r in kept.collect()) == [(0, 7), (1, 3), (2, None), (3, 9)]
