"""Find the connected components of a graph given as an edge list.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's size rather than
with its diameter, and the edge list never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subtally.operators.skew import HotKeys, find_hot_keys, salted_join
from subtally.workspace import materialize


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, exact_hubs: bool = False
) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``. The minimum nodes themselves are omitted.

    High-degree nodes are salted. They are detected by sampling, or by counting all edges if ``exact_hubs`` is set.
    """
    edges = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(_explode_endpoints(edges), ["node"], exact_hubs)
        edges = materialize(_small_star(_large_star(edges, hot_keys), hot_keys))
    return edges.withColumnRenamed("neighbour", "component")


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(F.posexplode(F.array("node", "neighbour")).alias("end", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour. Edges always point from a ``node`` to a smaller ``neighbour``."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = salted_join(edges, min_neighbours, ["neighbour"], "left", hot_keys)
    return joined.select("node", F.coalesce("lowest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = salted_join(
        edges, _find_min_neighbours(edges), ["node"], "inner", hot_keys
    )
    larger_node = F.when(
        F.col("neighbour") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("neighbour"))
    return joined.select(
        larger_node.alias("node"), F.col("lowest").alias("neighbour")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check convergence: every node with an outgoing edge has degree 1, so it points to its component's minimum."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.count("*").alias("links"), F.min("end").alias("upper_end"))
    )
    return degrees.filter("upper_end = 0 AND links > 1").isEmpty()
