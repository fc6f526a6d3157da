"""Group near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity, and connected components.

Each hash table buckets a vector by the signs of its dot products with random hyperplanes. Vectors that share a bucket
in any table are compared exactly, so there are no false positives. The caller sets the false negative rate for pairs at
the threshold.

Near duplicates would collide repeatedly across tables. To avoid redundant comparisons, each vector is assigned to a
cluster (the ``crowd`` column) identified by the minimum key hash in its buckets, and pairs within a cluster are compared
once. A vector is then shuffled only to those buckets that also contain another cluster. Identical vectors are
deduplicated up front.
"""

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import as_matrix, align_batches_to_groups
from tillhouse.llm.linking import (
    TILE_KEYS,
    UnionFind,
    build_component_lookup,
    partition_by_tile,
    with_cell_sizes,
)
from tillhouse.llm.tables import content_key, is_finite, read_embeddings
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize, materialize_and_measure

THRESHOLD = 0.98
MISS_RATE = 1e-4

_BUCKET_KEYS = ["label", "table", "bucket"]
_CLUSTER_TABLE_ID = -1

Batches = Iterator[pa.RecordBatch]


def choose_lsh_params(
    num_vectors: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash that make unrelated collisions rare, and the table count needed to meet ``miss_rate``."""
    bit_match_prob = 1 - acos(threshold) / pi
    # Cap the bits: at a low threshold they match less often, so adding more would only inflate the table count.
    bits = min(ceil(log2(num_vectors + 1)) + 4, int(log(0.05) / log(bit_match_prob)))
    return bits, ceil(log(miss_rate) / log(1 - bit_match_prob**bits))


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = as_matrix(vectors, width).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_buckets(
    vectors: DataFrame, width: int, bits: int, tables: int, seed: int
) -> DataFrame:
    hyperplanes = np.random.default_rng(seed).standard_normal((width, tables * bits))

    def compute_buckets(column: pa.Array) -> pa.Array:
        signs = (_normalize_vectors(column, width) @ hyperplanes > 0).reshape(
            len(column), tables, bits
        )
        offsets = np.arange(len(column) + 1, dtype=np.int32) * tables
        return pa.ListArray.from_arrays(
            offsets, (signs @ (1 << np.arange(bits))).ravel()
        )

    return vectors.withColumn(
        "buckets", arrow_udf(compute_buckets, "array<long>")("vector")
    )


def _find_similar_pairs(
    unit_vectors: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> np.ndarray:
    left_matches, right_matches = np.nonzero(
        unit_vectors[left_rows] @ unit_vectors[right_rows].T >= threshold
    )
    return np.stack([left_rows[left_matches], right_rows[right_matches]])


def _comparison_blocks(
    cluster_ids: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return blocks covering every pair in a tile except those within its largest cluster."""
    unique_ids, sizes = np.unique(
        cluster_ids[np.concatenate([left_rows, right_rows])], return_counts=True
    )
    left_in_largest = cluster_ids[left_rows] == unique_ids[sizes.argmax()]
    right_outside_largest = cluster_ids[right_rows] != unique_ids[sizes.argmax()]
    return [
        (left_rows[~left_in_largest], right_rows),
        (left_rows[left_in_largest], right_rows[right_outside_largest]),
    ]


def _build_candidate_cells(hashed: DataFrame) -> DataFrame:
    """Return the members of each multi-cluster bucket, plus those of each cluster as a bucket in a reserved table."""
    members = hashed.select(
        "key", "label", posexplode("buckets").alias("table", "bucket")
    )
    cell_size = col("cell_size")
    colliding_members = materialize(
        with_cell_sizes(members, _BUCKET_KEYS, 1).dropna(subset="cell_size")
    )
    weight = F.max(cell_size).alias("weight")
    bucket_leaders = colliding_members.groupBy(_BUCKET_KEYS).agg(
        F.min(xxhash64("key")).alias("leader"), weight
    )
    with_leaders = lookup(
        colliding_members, bucket_leaders, _BUCKET_KEYS, weight=col("weight")
    )
    clusters = materialize(
        with_leaders.groupBy("key", "label").agg(F.min("leader").alias("crowd"))
    )

    # Each key has at most one row per table, so this join is not skewed.
    with_clusters = colliding_members.join(clusters.drop("label"), "key")
    mixed_buckets = (
        with_clusters.groupBy(_BUCKET_KEYS)
        .agg((F.min("crowd") < F.max("crowd")).alias("is_mixed"), weight)
        .filter("is_mixed")
    )
    inter_cluster_cells = (
        lookup(with_clusters, mixed_buckets, _BUCKET_KEYS, weight=col("weight"))
        .filter("is_mixed")
        .select(with_clusters.columns)
    )
    intra_cluster_cells = clusters.withColumns(
        {"table": lit(_CLUSTER_TABLE_ID), "bucket": col("crowd")}
    )
    return inter_cluster_cells.unionByName(
        with_cell_sizes(intra_cluster_cells, _BUCKET_KEYS, 1).dropna(subset="cell_size")
    )


def _compare(tiles: DataFrame, width: int, tables: int, threshold: float) -> DataFrame:
    """Compare vectors within each tile and return each matched vector's per-tile link count and union-find ``parent``."""

    def compare_batches(batches: Batches) -> Batches:
        for batch, offsets in align_batches_to_groups(
            batches, [*_BUCKET_KEYS, *TILE_KEYS]
        ):
            unit_vectors, buckets = _normalize_vectors(
                batch["vector"], width
            ), as_matrix(batch["buckets"], tables)
            table_ids, cluster_ids, copies, block, low_block, high_block = (
                batch[name].to_numpy()
                for name in ("table", "crowd", "copies", "block", *TILE_KEYS)
            )
            union_find = UnionFind(len(batch))
            link_counts = np.zeros(len(batch), np.int64)
            for start, end in zip(offsets, offsets[1:]):
                rows = np.arange(start, end)
                is_cluster_tile = table_ids[start] == _CLUSTER_TABLE_ID
                left_rows = rows[block[rows] == low_block[start]]
                right_rows = rows[block[rows] == high_block[start]]
                block_pairs = (
                    [(left_rows, right_rows)]
                    if is_cluster_tile
                    else _comparison_blocks(cluster_ids, left_rows, right_rows)
                )
                src, dst = np.concatenate(
                    [
                        _find_similar_pairs(unit_vectors, *block_pair, threshold)
                        for block_pair in block_pairs
                    ],
                    axis=1,
                )
                unique_mask = (src < dst) | (low_block[start] != high_block[start])
                unique_mask &= is_cluster_tile | (cluster_ids[src] != cluster_ids[dst])
                src, dst = src[unique_mask], dst[unique_mask]
                # Count an inter-cluster pair only in the first table where it shares a bucket.
                for earlier_buckets in buckets.T[
                    : table_ids[start] if len(src) and not is_cluster_tile else 0
                ]:
                    is_new = earlier_buckets[src] != earlier_buckets[dst]
                    src, dst = src[is_new], dst[is_new]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                union_find.link(src, dst)
            linked_rows = np.flatnonzero(link_counts)
            keys = batch["key"]
            yield pa.record_batch(
                {
                    "key": keys.take(linked_rows),
                    "parent": keys.take(union_find.roots[linked_rows]),
                    "links": link_counts[linked_rows],
                }
            )

    return tiles.mapInArrow(compare_batches, "key binary, parent binary, links long")


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    miss_rate: float = MISS_RATE,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of direct links), ``component_id`` (the
    minimum id in its connected component), and ``kept`` (whether the row has that id).

    Similarity is computed in double precision, and shorter vectors are zero-padded. Rows with a null label or a null,
    zero or non-finite vector have no links. Duplicate rows link to each other. A null id is used as the component id
    only if the component has no other id. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    vector, label = col("embedding"), col("label")
    is_valid = (
        label.isNotNull() & is_finite(vector) & exists(vector, lambda value: value != 0)
    )
    key = when(is_valid, content_key(label, vector)).alias("key")
    rows = embeddings.select(
        "vec_id", key, label.cast("string").alias("label"), vector.alias("vector")
    )

    distinct_vectors = (
        rows.dropna(subset="key")
        .groupBy("key")
        .agg(
            *(first(name).alias(name) for name in ("label", "vector")),
            F.min("vec_id").alias("least_id"),
            count("*").alias("copies"),
        )
    )
    distinct_vectors, metrics = materialize_and_measure(
        distinct_vectors, count=count("*"), width=F.max(size("vector"))
    )
    width, (bits, tables) = metrics["width"] or 1, choose_lsh_params(
        metrics["count"], threshold, miss_rate
    )
    hashed = materialize(_with_buckets(distinct_vectors, width, bits, tables, seed))

    candidates = _build_candidate_cells(hashed).join(
        hashed.select("key", "vector", "buckets", "copies"), "key"
    )
    matches = materialize(
        _compare(
            partition_by_tile(candidates, _BUCKET_KEYS, "key", block_rows),
            width,
            tables,
            threshold,
        )
    )

    link_counts = matches.groupBy("key").agg(F.sum("links").alias("links"))
    nodes = lookup(
        distinct_vectors.select("key", "least_id", "copies"),
        link_counts,
        ["key"],
        weight=lit(1),
    )
    with_components = build_component_lookup(
        nodes, "key", matches.select("key", "parent")
    ).attach(rows.select("vec_id", "key"))
    component_id = coalesce("component_id", "vec_id")
    return with_components.select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def run_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings and return each one's near-duplicate count, component id, and ``kept`` flag."""
    return embedding_groups(read_embeddings(spark, data_dir))
