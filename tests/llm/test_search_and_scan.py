"""Vector search and license scan against brute force."""

from __future__ import annotations

import random

from fleetrecon.llm import licenses, vector_search
from tests.llm.rows import documents, odd_documents, prose


def plain_top(queries, rows, k):
    out = []
    for q, v in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(v, w, strict=False)), i) for i, w in rows if i != q
        )
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_IN_BLOCK", 40)
    monkeypatch.setattr(vector_search, "QUERIES_IN_BLOCK", 7)
    rng = random.Random(2)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(rng.choice([0, 3, 6, 6, 6, 9]))]) for i in range(150)]
    rows += [(i, [1, 1, 1, 1, 1, 1]) for i in range(200, 290)]  # a very common vector
    table = spark.createDataFrame([*rows, (None, [1]), (999, None)], "vec_id long, vector array<long>")
    queries = [r for r in rows if r[0] % 10 == 0]
    got = vector_search.top_k(table.filter("vec_id % 10 = 0"), table, 5)
    assert sorted(map(tuple, got.collect())) == plain_top(queries, rows, 5)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(0, [1]), (50, [2])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.top_k(table, table).collect())) == [(0, 1, 50, 2), (50, 1, 0, 2)]
    assert vector_search.top_k(table, table.filter("vec_id < 0")).count() == 0
    assert vector_search.top_k(table.filter("vec_id = 0"), table.filter("vec_id = 0")).count() == 0


def test_repeated_ids_stand_for_all_their_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES_IN_BLOCK", 20)
    rng = random.Random(4)
    rows = [(rng.randrange(30), [rng.randrange(-3, 4) for _ in range(5)]) for _ in range(90)]
    rows += rows[:20]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    best = {}
    for q, v in rows:
        for i, w in rows:
            if q % 5 == 0 and i != q:
                score = sum(a * b for a, b in zip(v, w, strict=True))
                best[q, i] = max(best.get((q, i), score), score)
    wanted = []
    for q in {q for q, _ in best}:
        ranked = sorted((-s, i) for (of, i), s in best.items() if of == q)[:5]
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    got = vector_search.top_k(table.filter("vec_id % 5 = 0"), table, 5)
    assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [nan]), (3, [inf]), (4, [None, 1.0]), (5, None), (6, [-inf]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    kept = table.filter(vector_search.usable("embedding")).select(
        "vec_id", vector_search.quantized("embedding").alias("v")
    )
    assert sorted((r.vec_id, r.v) for r in kept.collect()) == [(1, [128, -1]), (7, [])]


def plain_scan(text, notices, least=0.8):
    found = {}
    hashes = licenses.shingles(text).tolist()
    for name, texts in notices.items():
        for notice in texts:
            own = licenses.shingles(notice).tolist()
            for i in range(len(hashes)):
                share = len(set(own) & set(hashes[i : i + len(own)])) / len(set(own))
                if share >= least:
                    found[name] = max(found.get(name, 0), share)
    return found


def test_notices_are_found_anywhere(spark):
    # Licenses without relatives among them, so that every match counts.
    names = ("MIT", "Apache-2.0", "GPL-3.0", "BSD", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0")
    notices = {name: licenses.NOTICES[name] for name in names}
    rows, at = [], 0
    for name, texts in notices.items():
        for notice in texts:
            for before in (0, 1, 17, 333):
                changed = notice.upper() if before == 17 else notice.replace(" copy", " copies")
                rows.append((at, f"{prose(at, before)}\n{changed} {prose(at + 1, 40)}", None, None, 0, None, 0))
                at += 1
    rows += [(r[0] + 10_000, *r[1:]) for r in odd_documents()]
    rows.append((5_000, "All rights reserved. Licensed under other terms.", None, None, 0, None, 0))
    got = {}
    for r in licenses.scan_licenses(documents(spark, rows), notices).collect():
        got.setdefault(r.doc_id, {})[r.license_id] = r.containment
    want = {r[0]: found for r in rows if (found := plain_scan(r[1], notices))}
    assert {k: set(v) for k, v in got.items()} == {k: set(v) for k, v in want.items()}
    assert len(want) >= 0.9 * at


def test_every_notice_gets_its_own_name(spark):
    cases = [(name, x) for name, texts in licenses.NOTICES.items() for x in texts]
    cases += [
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of "
         "the GNU General Public License as published by the Free Software Foundation; either version 2 of the "
         "License, or (at your option) any later version."),
    ]
    rows = [(i, f"{prose(i, 9)} {x} {prose(i, 30)}", None, None, 0, None, 0) for i, (_, x) in enumerate(cases)]
    both = " ".join(licenses.NOTICES[x][1] for x in ("GPL-2.0", "GPL-3.0"))  # one after the other
    got = {}
    for r in licenses.scan_licenses(documents(spark, [*rows, (-1, both, None, None, 0, None, 0)])).collect():
        got.setdefault(r.doc_id, set()).add(r.license_id)
    assert got.pop(-1) == {"GPL-2.0", "GPL-3.0"}
    assert got == {i: {name} for i, (name, _) in enumerate(cases)}


def test_scan_of_an_empty_table(spark):
    assert licenses.scan_licenses(documents(spark, [])).count() == 0
