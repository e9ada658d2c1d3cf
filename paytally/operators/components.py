"""Connected components by alternating star contractions.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, no component is ever collected into a single task, and a chain of n nodes
converges in about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from paytally.operators.joins import lookup
from paytally.scratch import materialize

_SYMMETRIC_EDGES_SQL = "stack(2, node, root, root, node) AS (node, neighbour)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges (`node`, `root`) with root < node.

    The minimum node of a component appears only as a `root`.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS lowest"))
    reversed_edges = edges.selectExpr("root AS node", "node AS neighbour")
    return lookup(reversed_edges, min_neighbours, ["node"]).selectExpr(
        "neighbour AS node", "nvl(lowest, node) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS lowest"))
    return (
        lookup(edges, min_neighbours, ["node"], "inner")
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either only a root or connected to exactly one root."""
    return (
        edges.selectExpr(_SYMMETRIC_EDGES_SQL)
        .groupBy("node")
        .agg(expr("count(*) > 1 AND min(neighbour) < node AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
