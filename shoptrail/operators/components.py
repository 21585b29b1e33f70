"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.session import MaterializedFrame


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column undirected edge list to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted. Each iteration shortens all paths by a constant factor, so
    even very long chains converge quickly. Neighbours are aggregated and joined back rather than
    collected into a list, so nodes can have any degree.
    """
    src, dst = edges.columns
    oriented_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    )
    materialized = MaterializedFrame(oriented_edges.distinct())
    while not _is_star_forest(materialized.rows):
        materialized = materialized.followed_by(
            _small_star(_large_star(materialized.rows))
        )
    return materialized.rows


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return skew_safe_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        skew_safe_join(edges, _find_min_neighbours(edges), ["node"])
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_upper)"
    )
    node_status = endpoints.groupBy("node").agg(
        F.expr("count(*) > 1 AND any(is_upper) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
