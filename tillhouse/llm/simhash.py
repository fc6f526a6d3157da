"""Cluster near-duplicate documents by SimHash, using a grid range join on per-segment bit counts.

Each fingerprint is embedded as the popcounts of its 32 two-bit segments. Flipping a bit changes one count by one, so
the Manhattan distance between two embeddings is a lower bound on the Hamming distance between their fingerprints.

Points within distance d differ along at most d axes. If the axes are split into more than d bands, such points share a
cell in at least one of the grids that omit d bands. Candidate pairs in each cell are pruned by Manhattan distance and
then verified by Hamming distance. There are no false negatives, and fingerprints are deduplicated before the join.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import align_batches_to_groups
from tillhouse.llm.linking import (
    TILE_KEYS,
    UnionFind,
    build_component_lookup,
    partition_by_tile,
    with_cell_sizes,
)
from tillhouse.llm.tables import (
    as_row_struct,
    content_key,
    read_documents,
    sanitized_text,
)
from tillhouse.operators.joins import LookupTable
from tillhouse.sources.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Probability that two random fingerprints have the same popcount in a given segment.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Approximate cost of shuffling one row, measured in pair comparisons.
_PAIRS_PER_ROW = 200
_SHINGLE_BATCH_SIZE = 1 << 16

Batches = Iterator[pa.RecordBatch]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        end = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(
                    words[start + offset : end + offset]
                    for offset in range(shingle_size)
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", end - start
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted. Text
    shorter than ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def segment_counts(fingerprints: Column) -> Column:
    """Encode each segment's popcount in unary (00, 01 or 11), so Manhattan distance is the number of differing bits."""
    shifted = shiftrightunsigned(fingerprints, 1)
    any_set = fingerprints.bitwiseOR(shifted)
    both_set = fingerprints.bitwiseAND(shifted)
    return any_set.bitwiseAND(_LOW_BITS_MASK).bitwiseOR(
        shiftleft(both_set.bitwiseAND(_LOW_BITS_MASK), 1)
    )


def choose_grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return one axis bitmask per grid, minimizing the estimated cost. Larger inputs get more and finer grids."""

    def estimate_cost(num_bands: int) -> float:
        cell_size = num_points * _EQUAL_COUNT_PROBABILITY ** (
            _SEGMENTS * (num_bands - max_distance) / num_bands
        )
        return comb(num_bands, max_distance) * (_PAIRS_PER_ROW + cell_size / 2)

    num_bands = min(range(max_distance + 1, _SEGMENTS + 1), key=estimate_cost)
    band_masks = [
        sum(3 << 2 * segment for segment in range(band, _SEGMENTS, num_bands))
        for band in range(num_bands)
    ]
    grid_masks = [
        sum(subset) for subset in combinations(band_masks, num_bands - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _find_links(
    fingerprints: DataFrame, num_points: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints that are within ``max_distance`` of each other."""

    def verify_candidates(batches: Batches) -> Batches:
        for batch, offsets in align_batches_to_groups(batches, ["cell", *TILE_KEYS]):
            hashes, counts = (
                batch[name].to_numpy().view(np.uint64)
                for name in ("fingerprint", "counts")
            )
            unique_hashes, nodes = np.unique(hashes.view(np.int64), return_inverse=True)
            union_find = UnionFind(len(unique_hashes))
            rows = np.arange(len(batch))
            remaining_in_group = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
            for step in range(1, remaining_in_group.max() + 1):
                rows = rows[remaining_in_group[rows] >= step]
                matches = rows[
                    np.bitwise_count(counts[rows] ^ counts[rows + step]) <= max_distance
                ]
                matches = matches[
                    np.bitwise_count(hashes[matches] ^ hashes[matches + step])
                    <= max_distance
                ]
                union_find.link(nodes[matches], nodes[matches + step])
            linked = np.flatnonzero(union_find.roots != np.arange(len(unique_hashes)))
            yield pa.record_batch(
                {
                    "one": unique_hashes[linked],
                    "other": unique_hashes[union_find.roots[linked]],
                }
            )

    masks = array(
        *(
            lit(mask).cast("long")
            for mask in choose_grid_masks(num_points, max_distance)
        )
    )
    embedded_df = fingerprints.select(
        "fingerprint", segment_counts(col("fingerprint")).alias("counts")
    )
    # Hash collisions between cells are harmless: they only add comparisons.
    cell = xxhash64("mask", col("counts").bitwiseAND(col("mask")))
    cells_df = embedded_df.withColumn("mask", explode(masks)).select(
        cell.alias("cell"), *embedded_df.columns
    )
    tiles_df = partition_by_tile(
        with_cell_sizes(cells_df, ["cell"], block_rows),
        ["cell"],
        "fingerprint",
        block_rows,
    )
    return tiles_df.mapInArrow(verify_candidates, "one long, other long")


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, block_rows: int = 2048
) -> DataFrame:
    """Add ``component_id`` and ``root`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 1}")
    distinct_df = df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id"), count("*").alias("copies")
    )
    distinct_df, metrics = materialize_and_measure(distinct_df, points=count("*"))
    edges_df = _find_links(distinct_df, metrics["points"], max_distance, block_rows)
    return (
        build_component_lookup(distinct_df, "fingerprint", edges_df)
        .attach(df)
        .drop("copies")
    )


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, including those of null and blank texts.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, texts are never truncated, and empty input produces an empty result.
    """
    df = materialize(
        documents.select(
            "doc_id", fingerprint(sanitized_text(), shingle_words).alias("fingerprint")
        )
    )
    return group_fingerprints(df, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each ``simhash_groups`` component, preserving the input columns."""
    key = content_key(col("doc_id"), col("text")).alias("key")
    df = materialize(
        documents.select(
            "doc_id",
            key,
            fingerprint(sanitized_text(), shingle_words).alias("fingerprint"),
        )
    )
    min_id_df = group_fingerprints(df, max_distance).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    canonical_df = (
        min_id_df.groupBy("root", "key")
        .count()
        .groupBy("root")
        .agg(F.min(struct("key", "count")).alias("chosen"))
    )
    canonical_lookup = LookupTable(
        canonical_df.select("chosen.*"), ["key"], col("count"), most=F.max("count")
    )
    matched_df = canonical_lookup.attach(
        documents.select(key, as_row_struct(documents))
    ).filter(col("count").isNotNull())
    has_duplicates = (canonical_lookup.measured["most"] or 0) > 1
    return (
        matched_df.dropDuplicates(["key"]) if has_duplicates else matched_df
    ).select("row.*")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = simhash_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )
