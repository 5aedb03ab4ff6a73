"""Connected components by randomized contraction.

In each iteration, every node selects the minimum-hash member of its neighbourhood as its
representative, and nodes with the same representative are merged. The graph shrinks by a constant
factor per iteration, even along a path. Each iteration needs only a minimum per node, so
high-degree nodes do not cause skew (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).

That rule only halves a star graph. Here, each node instead uses the representative of its
minimum-hash neighbour, which collapses a star in one step and reaches twice as far along a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varloom.operators.joins import join_lookup
from varloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to another node.

    Each component is identified by one of its nodes. ``edges`` must have two non-null columns of
    the same type.
    """
    edges = materialize(_normalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(
            _compute_contraction_mapping(edges, len(mappings)), "moves"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = join_lookup(
                edges, mapping.toDF(endpoint, "moved"), [endpoint], "inner"
            )
            edges = joined.drop(endpoint).withColumnRenamed("moved", endpoint)
        edges = materialize(_normalize_edges(edges), "edges")

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        component_lookup = components.withColumnRenamed("node", "moved")
        components = join_lookup(mapping, component_lookup, ["moved"]).select(
            "node", F.coalesce("component", "moved").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _compute_contraction_mapping(edges: DataFrame, iteration: int) -> DataFrame:
    def rank_by_hash(col_name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), col_name).alias("rank"),
            F.col(col_name).alias("node"),
        )

    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy(F.xxhash64("node"), "node")
        .agg(F.min(rank_by_hash("neighbour")).alias("least"))
    )
    representative = F.least("least", rank_by_hash("node"))["node"]
    representatives = min_neighbours.select(
        F.col("node").alias("neighbour"), representative.alias("moved")
    )
    nodes = min_neighbours.select("node", F.col("least.node").alias("neighbour"))
    return join_lookup(nodes, representatives, ["neighbour"], "inner").select(
        "node", "moved"
    )
