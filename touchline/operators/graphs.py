"""Graph algorithms implemented as joins, regardless of graph size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.sql import named_columns
from touchline.operators.sizing import prepare_lookup_side, materialize_if_large
from touchline.sources.scratch import materialize


def connected_components(edges: DataFrame, level: int = 0) -> DataFrame:
    """Return the connected ``component`` of each ``node`` in ``edges`` (node, other), ignoring self-loops.

    Each node is merged into the first-ranked node in its neighbourhood, and the contracted graph is processed
    recursively. After the first level, nodes are ranked by a new hash each time, so even a long chain shrinks
    by a constant factor per level (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(edges.filter("node != other").distinct())
    if edges.isEmpty():
        return edges.selectExpr("node", "other AS component").limit(0)
    priority = f"xxhash64(neighbour, {level})" if level else "neighbour"
    neighbours = edges.selectExpr(
        "stack(4, node, other, other, node, node, node, other, other) AS (node, neighbour)"
    )
    parents = materialize_if_large(
        neighbours.groupBy("node").agg(
            *named_columns(parent=f"min_by(neighbour, {priority})")
        )
    )
    contracted_edges = (
        edges.join(parents, "node")
        .join(parents.selectExpr("node AS other", "parent AS other_parent"), "other")
        .selectExpr(
            "least(parent, other_parent) AS node",
            "greatest(parent, other_parent) AS other",
        )
    )
    parent_components = connected_components(
        contracted_edges, level + 1
    ).withColumnRenamed("node", "parent")
    joined = parents.join(prepare_lookup_side(parent_components), "parent", "left")
    return joined.selectExpr("node", "coalesce(component, parent) AS component")
