"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.runtime import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row for each node in the undirected edge list (a, b).

    Each component is labelled with one of its nodes. Every iteration maps each node to the
    lowest-hash node in its neighbourhood, then contracts the edges between the resulting groups.
    The graph shrinks by a constant factor on average, so long chains take O(log n) iterations.
    Adjacency lists are never collected.
    """
    mappings: list[DataFrame] = []
    edges = durable(edges)
    while not mappings or not edges.isEmpty():
        # Reuse each seed for two iterations, as a star graph needs two to contract to one node.
        mapping = durable(_find_min_neighbours(edges, seed=len(mappings) // 2))
        mappings.append(mapping)
        edges = durable(_contract_edges(edges, mapping))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = f"if(xxhash64({seed}, a) <= xxhash64({seed}, b), a, b) AS lower"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "group_a"), "a")
        .join(mapping.toDF("b", "group_b"), "b")
        .where("group_a != group_b")
        .selectExpr("least(group_a, group_b) AS a", "greatest(group_a, group_b) AS b")
        .distinct()
    )
