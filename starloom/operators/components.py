"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from starloom.operators.lookup import lookup
from starloom.sources.scratch import make_iteration_materialiser


def build_group_edges(members: DataFrame, node_column: str) -> DataFrame:
    """Build an edge from each node to the minimum node with the same non-null values in all other columns.

    This gives the same connectivity as linking every pair in a group, with only one edge per member.
    """
    group_columns = [name for name in members.columns if name != node_column]
    min_nodes = members.groupBy(*group_columns).agg(F.min(node_column).alias("low"))
    joined = lookup(members, min_nodes, group_columns, few_matches=True)
    return joined.filter(col(node_column) != col("low")).select(
        "low", col(node_column).alias("high")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edges`` must have two columns of non-null nodes. Both steps preserve connectivity while rewiring edges
    towards the minimum node, until each component is a star centred on it. The number of steps is roughly
    logarithmic in the length of the longest path, and the edge count never increases.
    """
    endpoints = edges.columns
    materialise = make_iteration_materialiser(edges.sparkSession)
    oriented = edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    graph = materialise(oriented.filter(col("high") != col("low")).distinct())
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        graph = materialise(
            next(steps)(graph).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if graph.filter("moved").isEmpty() else 0
    return graph.select(col("high").alias("node"), col("low").alias("root"))


def _with_min_neighbour(graph: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``: the minimum neighbour of each edge's ``endpoint``, or null if it has no smaller neighbour."""
    min_neighbours = graph.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return lookup(graph, min_neighbours, endpoint, few_matches=True)


def _large_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    return _with_min_neighbour(graph, "low").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("least")
    return _with_min_neighbour(graph, "high").select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_rewired.alias("moved"),
    )
