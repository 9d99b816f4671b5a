"""Graph algorithms that traverse paths of any length in a logarithmic number of joins, checkpointing each iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from mailroster.operators.joins import lookup
from mailroster.session import materialize

# This many doublings cover any path that fits in a table, so needing more implies a cycle.
_MOST_DOUBLINGS = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node in its component, given undirected edges as two columns.

    Returns ``node`` and ``component`` for all nodes except each component's minimum. Implements the
    alternating large-star and small-star algorithm from Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neighbourhoods are only aggregated to their minimum, never collected.
    """
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    links = materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.toDF("node", "component")


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``node`` to ``successor`` edges, adding the terminal node as ``end`` and its distance as ``hops``.

    Uses pointer jumping, which doubles the distance covered in each iteration. Requires one row per node and no cycles.
    """
    paths = materialize(
        edges.selectExpr("node", "successor", "successor AS end", "1L AS hops")
    )
    for _ in range(_MOST_DOUBLINGS):
        next_paths = paths.selectExpr(
            "node AS end", "end AS next_end", "hops AS next_hops"
        )
        if paths.select("end").distinct().join(next_paths, "end").isEmpty():
            return paths
        paths = materialize(
            lookup(paths, next_paths, "end").selectExpr(
                "node",
                "successor",
                "coalesce(next_end, end) AS end",
                "hops + coalesce(next_hops, 0) AS hops",
            )
        )
    raise ValueError("the successors form a cycle")


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    return lookup(links, min_neighbours, "low").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(links, _min_neighbours(links), "high", "inner")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("least"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = links.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
