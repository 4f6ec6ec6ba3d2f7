"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the graph diameter. Every step is an aggregation and a join,
so a node's adjacency list is never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillroll.operators.combine import join_summary
from tillroll.sources.scratch import Workspace


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` and its ``root``, the smallest id in its component.

    Root nodes have no row of their own.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    with Workspace(edges.sparkSession) as workspace:
        current_edges = workspace.keep(oriented_edges.distinct())
        while not _has_converged(current_edges):
            previous_edges, current_edges = current_edges, workspace.keep(
                _small_star(_large_star(current_edges))
            )
            workspace.release(previous_edges)
        return workspace.hand_over(current_edges)


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: redirect each edge to the smallest node its root points to, if any."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_summary(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other roots to its smallest root."""
    joined = join_summary(edges, _min_root_per_node(edges), ["node"], "left")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    return (
        endpoints.groupBy("id")
        .agg(expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
