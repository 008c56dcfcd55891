"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.functions.sql import exprs
from siltworks.operators.joins import lookup_join
from siltworks.session import checkpoint_to_storage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in undirected two-column ``edges`` with its ``component``'s minimum node.

    The minimum node itself is omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count. A node's neighbours are only aggregated with ``min``, never collected.
    """
    oriented_edges = edges.toDF("a", "b").filter("a != b")
    oriented_edges = checkpoint_to_storage(
        oriented_edges.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        oriented_edges = checkpoint_to_storage(_small_star(_large_star(oriented_edges)))
        if oriented_edges.filter("moved").isEmpty():
            return oriented_edges.selectExpr("high AS node", "low AS component")


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*exprs("high AS node")).agg(*exprs("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    return lookup_join(edges, _find_min_neighbors(edges), {"low": "node"}).selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum of those neighbours."""
    rewired = lookup_join(
        edges, _find_min_neighbors(edges), {"high": "node"}
    ).selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )
    return rewired.groupBy("high", "low").agg(*exprs("bool_or(moved) AS moved"))


def ancestor_paths(parents: DataFrame) -> DataFrame:
    """Return each ``node``, its ``path`` and a cycle flag (``loops``) from (node, parent) rows.

    The path starts at the node and lists each ancestor once. It ends at a node whose parent is
    null or unknown, unless it reaches a cycle. Each step appends the path of the next node
    (pointer doubling), so paths double in length.
    """
    paths = parents.toDF("node", "next").selectExpr(
        "*", "array(node) AS path", "false AS loops"
    )
    while True:
        paths = checkpoint_to_storage(_double_paths(_double_paths(paths)))
        if paths.filter("next IS NOT NULL").isEmpty():
            return paths.drop("next")


def _double_paths(paths: DataFrame) -> DataFrame:
    next_paths = paths.selectExpr("node AS next", "struct(next, path, loops) AS ahead")
    has_cycle = (
        "loops OR coalesce(ahead.loops OR arrays_overlap(path, ahead.path), false)"
    )
    return lookup_join(paths, next_paths, "next").selectExpr(
        "node",
        f"IF({has_cycle}, NULL, ahead.next) AS next",
        "coalesce(array_union(path, ahead.path), path) AS path",
        f"{has_cycle} AS loops",
    )
