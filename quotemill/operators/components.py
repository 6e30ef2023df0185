"""Connected components of an undirected graph.

Implements the large-star, small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count grows with the logarithm of a component's size
rather than with its diameter. It uses only min aggregations and joins, so adjacency lists are never
collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from quotemill.operators.skew import salted_join
from quotemill.sources.scratch import checkpoint


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs`` has two columns holding the endpoints of each edge, in either order.
    """
    endpoints = [
        greatest(*pairs.columns).alias("node"),
        least(*pairs.columns).alias("root"),
    ]
    edges = checkpoint(
        pairs.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges), edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = salted_join(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, previous_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = salted_join(edges, min_neighbours, "node", counted=previous_edges)
    to_relink = joined.filter(col("root") != col("least"))
    return (
        min_neighbours.union(to_relink.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    nodes = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    stats = nodes.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return stats.filter((col("points") == 1) & (col("degree") > 1)).isEmpty()
