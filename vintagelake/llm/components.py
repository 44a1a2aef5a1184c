"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a roughly logarithmic
number of iterations. No step collects a node's neighbours, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import salted_join, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node, given edges from a ``node`` to a ``smaller`` one.

    A root is its component's smallest node. Each step is materialized, so executor loss recomputes only that step.
    """
    edges = store(edges.select("node", "smaller").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.withColumnRenamed("smaller", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(F.col("node").alias("smaller")).agg(
        F.min("smaller").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "smaller", ["node"], "left")
    return joined.select("node", F.coalesce("least", "smaller").alias("smaller"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("smaller").alias("least"))
    source_node = F.when(F.col("smaller") == F.col("least"), F.col("node")).otherwise(
        F.col("smaller")
    )
    joined = salted_join(edges, min_neighbours, "node", ["smaller"])
    return joined.select(
        source_node.alias("node"), F.col("least").alias("smaller")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple outgoing edges, or both an outgoing and an incoming edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, smaller, 0) AS (node, downwards)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("downwards").alias("downwards"), F.count("*").alias("links")
    )
    return degrees.filter("downwards > 0 AND links > 1").isEmpty()
