"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from claimscope.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for the endpoints of edges (``a``, ``b``). A component's ID is a member node.

    Each round rehashes the nodes and maps each to the lowest-hashed node among itself and its neighbours. This
    removes a constant fraction of the nodes regardless of topology, so even long chains converge in a few rounds.
    Each round is materialized, which lets Spark split skewed joins on high-degree nodes and tolerate executor loss.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        adjacency = edges.select(
            inline(
                array(
                    _edge_struct("a", "b"),
                    _edge_struct("b", "a"),
                    _edge_struct("a", "a"),
                    _edge_struct("b", "b"),
                )
            )
        )
        representative = min_by("neighbour", xxhash64(lit(len(mappings)), "neighbour"))
        mapping = materialize(
            adjacency.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "into"), endpoint)
                .withColumn(endpoint, col("into"))
                .drop("into")
            )
        edges = materialize(_normalize_edges(edges))

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "finally"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("finally", "component").alias("component")
        )
    return materialize(components)


def _edge_struct(node_col: str, neighbour_col: str) -> Column:
    return struct(col(node_col).alias("node"), col(neighbour_col).alias("neighbour"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
