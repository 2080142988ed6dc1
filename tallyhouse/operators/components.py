"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
iteration count grows with the logarithm of a component's size rather than with its diameter, and
the edge count never exceeds that of the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.joins import skew_join
from tallyhouse.storage.scratch import Scratch


def find_connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has two columns, the endpoints of each undirected edge. Every iteration is
    checkpointed to ``scratch``, so losing an executor recomputes at most one iteration.
    """
    edges = edges_df.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = scratch.save(edges.where("node > root").distinct())
    while True:
        edges = scratch.save(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour"))
        .toDF("root", "smallest")
    )
    return skew_join(edges, min_nodes, "root").selectExpr(
        "node", "least(root, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        skew_join(edges, min_nodes, "node")
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return node_stats.where("smallest < node AND degree > 1").isEmpty()
