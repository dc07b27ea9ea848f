"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of steps is logarithmic in component size. No step collects a node's neighbours: the minimum
uses partial aggregation, and adaptive query execution splits skewed joins on high-degree nodes.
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
    when,
)

from stratafit.session import ScratchSpace


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` with the smallest reachable node as its ``component``.

    The smallest node of each component is omitted from the result. The first two columns of
    ``input_edges`` are the endpoints of undirected edges. Duplicate edges are allowed.
    """
    src, dst = input_edges.columns[:2]
    oriented_edges = input_edges.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = scratch.store(oriented_edges.where(col("high") > col("low")).distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        parents = scratch.store(
            _get_min_neighbours(edges).withColumnRenamed("high", "low")
        )
        large_star = edges.join(parents, "low", "left")
        large_star = large_star.select("high", coalesce("smallest", "low").alias("low"))
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        centres = scratch.store(_get_min_neighbours(large_star))
        leaf = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
        small_star = (
            large_star.join(centres, "high")
            .select(leaf, "smallest")
            .toDF("high", "low")
        )
        previous_edges = edges
        edges = scratch.store(small_star.distinct())
        scratch.discard(previous_edges, parents, centres)
    return edges.toDF("node", "component")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.where((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
