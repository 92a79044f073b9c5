"""Connected components by alternating large-star and small-star steps.

A large-star step links every larger neighbour of a node to the smallest node around it; a
small-star step links a node and its smaller neighbours to the smallest of them.  Alternating
the two turns each component into a star around its smallest node in a number of rounds that
grows with the logarithm of the number of nodes, not with the longest chain.

Each step is a grouped minimum (partially aggregated before the shuffle) and an inner join,
which adaptive execution splits when one node has very many links, so no neighbourhood is ever
gathered into one task.  The links are written to the run folder after every round, so the
lineage stays one round deep and a lost executor only repeats the current round.  Rounds go on
until no link changes, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrecon.plans import versions


def _with_minimum(links: DataFrame) -> DataFrame:
    """(u, v, m): each link with the smallest ``v`` among the links of its ``u``."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    """Links point from the larger node ``u`` to the smaller ``v``, before and after."""
    both = links.union(links.select("v", "u"))
    near = _with_minimum(both).filter(F.col("v") > F.col("u"))
    return near.select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    near = _with_minimum(links)
    moved = near.filter(F.col("v") > F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.select("u", F.col("m").alias("v")).union(moved).distinct()


def component_roots(
    links: DataFrame, run_dir: str, max_rounds: int | None = None
) -> DataFrame:
    """(node, root) for every node that has a link to another one and isn't itself the root.

    ``links`` has two columns of one orderable type, in any direction; rows with a NULL and
    links of a node to itself don't count.  ``root`` is the smallest node of the component.
    ``max_rounds`` only guards against runaway jobs and raises when hit."""
    a, b = links.columns
    links = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col("u") > F.col("v"))  # a link with a NULL has u = v here
        .distinct()
    )
    state, rnd = None, 0
    while True:
        links = versions.write_table(links, f"{run_dir}/links_{rnd}")
        before, state = state, links.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))
        ).first()
        if state == before or state[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        if max_rounds is not None and rnd >= max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        rnd += 1
        links = _small_star(_large_star(links))


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    run_dir: str,
    node: str = "serial_key",
    attr: str = "attr",
    max_rounds: int | None = None,
) -> DataFrame:
    """(node, component, component_size) of a graph whose nodes are linked by shared attributes:
    ``component`` is the smallest node of the component (by code point for strings).  ``nodes``
    lists every node; ``edges`` holds distinct (node, attr) links.

    Every node of an attribute is linked to the attribute's smallest node, which joins them all
    with one link each instead of one for every pair."""
    smallest = edges.groupBy(attr).agg(F.min(node).alias("_first"))
    links = edges.join(smallest, attr).select(F.col(node).alias("_a"), F.col("_first").alias("_b"))
    roots = component_roots(links, run_dir, max_rounds)
    labels = (
        nodes.select(node)
        .distinct()
        .join(roots, F.col(node) == F.col("node"), "left")
        .select(F.col(node), F.coalesce("root", node).alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")
