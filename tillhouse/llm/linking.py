"""Shared helpers for near-duplicate detection: split candidate cells into bounded tiles and find connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import LookupTable, lookup

TILE_KEYS = ["low_block", "high_block"]


def with_cell_sizes(
    members_df: DataFrame, cell_keys: Sequence[str], size_threshold: int
) -> DataFrame:
    """Add ``cell_size``: the cell's row count if it exceeds ``size_threshold``, otherwise null."""
    sizes_df = (
        members_df.groupBy(*cell_keys)
        .agg(count("*").alias("cell_size"))
        .filter(col("cell_size") > size_threshold)
    )
    return lookup(members_df, sizes_df, cell_keys, weight=col("cell_size"))


def partition_by_tile(
    members_df: DataFrame, cell_keys: Sequence[str], node_col: str, block_rows: int
) -> DataFrame:
    """Repartition rows by cell and tile, and sort each partition by the same keys.

    A cell whose ``cell_size`` exceeds ``block_rows`` is split into blocks, and each pair of blocks forms a tile. Every
    pair of rows in the cell still shares a tile, but a task only has to hold two of its blocks at a time.
    """
    num_blocks = coalesce(ceil(col("cell_size") / block_rows), lit(1)).cast("int")
    block = col("block")
    other_block = col("other")
    replicated_df = members_df.withColumns(
        {"block": pmod(xxhash64(node_col), num_blocks).cast("int")}
    )
    replicated_df = replicated_df.withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tiled_df = replicated_df.withColumns(
        dict(zip(TILE_KEYS, (least(block, other_block), greatest(block, other_block))))
    )
    return (
        tiled_df.drop("other", "cell_size")
        .repartition(*cell_keys, *TILE_KEYS)
        .sortWithinPartitions(*cell_keys, *TILE_KEYS)
    )


class UnionFind:
    """Disjoint sets over nodes 0 to ``size`` - 1. Lets a task emit one edge per node instead of every matched pair."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (is_disjoint := self.roots[src] != self.roots[dst]).any():
            src = self.roots[src[is_disjoint]]
            dst = self.roots[dst[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def build_component_lookup(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> LookupTable:
    """Build a lookup table from node to connected component. ``nodes_df`` must have ``least_id`` and ``copies``.

    ``root`` is the component's minimum node, which uniquely identifies it, and ``component_id`` is its minimum id.
    """
    roots_df = connected_components(edges_df).withColumnRenamed("node", node_col)
    with_root_df = lookup(nodes_df, roots_df, [node_col], weight=lit(1)).withColumn(
        "root", coalesce("root", node_col)
    )
    components_df = with_root_df.groupBy("root").agg(
        F.min("least_id").alias("component_id"), count("*").alias("nodes")
    )
    components_df = components_df.filter(col("nodes") > 1)
    component_id = coalesce("component_id", "least_id")
    with_component_df = lookup(
        with_root_df, components_df, ["root"], weight=col("nodes")
    ).withColumn("component_id", component_id)
    return LookupTable(
        with_component_df.drop("nodes", "least_id"), [node_col], col("copies")
    )
