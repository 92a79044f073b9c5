"""Distributed operators against plain-Python brute force on generated inputs."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetrecon.operators.components import connected_components
from fleetrecon.operators.sequence import number_rows


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b", "c"]), st.integers(0, 5)),
                min_size=1, max_size=60))
def test_number_rows_matches_sorting(spark, rows):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(3)
    got = number_rows(df, [F.col("v").desc(), F.col("id").asc()], groups=["g"], out="n",
                      group_size="size")
    got = {(r.g, r.id): (r.n, r.size) for r in got.collect()}
    for g in {g for g, _, _ in data}:
        members = sorted([d for d in data if d[0] == g], key=lambda d: (-d[1], d[2]))
        for pos, d in enumerate(members, 1):
            assert got[(g, d[2])] == (pos, len(members))


def test_global_numbering_across_partitions(spark):
    keys = [f"K{i:05d}" for i in random.Random(7).sample(range(100000), 500)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    got = {r.k: r.n for r in number_rows(df, [F.col("k").asc()], out="n").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys), 1)}


def test_hot_group_is_split_over_partitions(spark):
    # One group holds most rows; its numbering must still be exact.
    data = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(data, "g string, i int")
    got = number_rows(df, [F.col("i").asc()], groups=["g"], out="n")
    bad = got.filter(F.col("n") != F.col("i") + 1).count()
    assert bad == 0


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members in comp.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


@settings(max_examples=5, deadline=None)
@given(st.integers(1, 10_000))
def test_components_match_union_find(spark, tmp_path_factory, seed):
    rnd = random.Random(seed)
    nodes = [f"S{i:03d}" for i in range(40)]
    edges = {(rnd.choice(nodes), f"a{rnd.randrange(30)}") for _ in range(45)}
    nd = spark.createDataFrame([(n,) for n in nodes], "serial_key string")
    ed = spark.createDataFrame(sorted(edges), "serial_key string, attr string")
    run = str(tmp_path_factory.mktemp("cc"))
    got = {r.serial_key: (r.component, r.component_size)
           for r in connected_components(nd, ed, run).collect()}
    assert got == _union_find(nodes, edges)


def test_identity_clusters_on_export_tables(spark, data_dir, tmp_path):
    """Clusters of the real exports equal a union-find over links built in plain SQL."""
    import os

    from fleetrecon import jobs
    from fleetrecon.jobs_sql import skey, tok
    from tests.compare import duckdb_rows

    tables = os.path.join(data_dir, "odd")
    host = "nullif(split_part(lower(trim({x}, ' ')), '.', 1), '')"
    _, rows = duckdb_rows(
        tables,
        f"""select {skey(tok('serial_number'))} k, {tok('device_id')} d,
                   {tok('azure_ad_device_id')} a, {host.format(x=tok('device_name'))} h
            from cloud_export
            union all
            select {skey(tok('serial_number'))}, null, null, {host.format(x=tok('name'))}
            from onprem_export""",
    )
    nodes = sorted({k for k, *_ in rows if k is not None})
    edges = set()
    for k, d, a, h in rows:
        if k is None:
            continue
        for tag, v in (("d", d), ("a", a), ("h", h)):
            if v is not None:
                edges.add((k, f"{tag}:{v}"))
    expected = _union_find(nodes, edges)
    got = {r.serial_key: (r.cluster_id, r.cluster_size)
           for r in jobs.device_identity_clusters(spark, tables, run_dir=str(tmp_path)).collect()}
    assert got == expected
