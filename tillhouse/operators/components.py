"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain of n edges
converges in about log n steps, and no step collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, scratch_made


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, map each ``node`` to the smallest node in its component, as ``root``.

    Root nodes and isolated nodes are omitted from the result.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    with scratch_made() as previous_dirs:
        edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        with scratch_made() as new_dirs:
            edges = materialize(_small_star(_large_star(edges)))
        for scratch_dir in (*previous_dirs, *new_dirs[:-1]):
            scratch_dir.remove()
        previous_dirs = new_dirs[-1:]
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has one root and no root has an outgoing edge. Edges point from larger to smaller nodes."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(True), "root", lit(False)).alias("end", "outgoing")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("outgoing").alias("has_root"), count("*").alias("degree")
    )
    return degrees.filter(col("has_root") & (col("degree") > 1)).isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    joined = lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _get_min_neighbours(edges), ["node"])
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
