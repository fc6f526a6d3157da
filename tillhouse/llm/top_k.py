"""Exact top-k inner product search with norm and partial-sum pruning, based on Li et al., "FEXIPRO" (2017).

Candidates are scanned by descending norm, since by Cauchy-Schwarz the norm bounds the score. All vectors are rotated
onto the candidates' singular vectors, which concentrates each inner product in its leading terms. Those terms are
summed, the remainder is bounded by the two residual norms, and only pairs that could reach the top k are scored.

Candidates are range-partitioned into blocks once and never reshuffled. Queries are broadcast in batches of bounded
size. Each batch scans the highest-norm block first, followed by progressively larger ranges of blocks. The running
top-k scores prune low-norm candidates and nearly all rows that later blocks would otherwise return.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import as_matrix
from tillhouse.llm.tables import content_key, is_finite, read_embeddings
from tillhouse.sources.scratch import materialize, materialize_and_measure

K = 5
SCALE = 256
QUERY_STRIDE = 50
WAVE_BYTES = 64 * 1024 * 1024

# Upper bounds are padded by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_HEAD_ENERGY = 0.9
_QUERY_BATCH_SIZE = 2048
_CANDIDATE_BATCH_SIZE = 512
_VALUE_BATCH_SIZE = 1 << 20
_BLOCK_GROWTH = 16
_NO_LOWER_BOUND = -(1 << 63)
_RESULT_SCHEMA = "key binary, query_id long, vec_id long, score long"
_OVERFLOW_MESSAGE = "a score among the best does not fit 64 bits"

TOP_INNER_PRODUCTS_SQL = f"""
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor({SCALE} * x::DOUBLE)) AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
)
SELECT q.vec_id AS query_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, c.vec_id)::INT AS rank,
    c.vec_id, score
FROM vectors q, vectors c, LATERAL (SELECT list_inner_product(q.vector, c.vector)::BIGINT AS score)
WHERE q.vec_id % {QUERY_STRIDE} = 0 AND q.vec_id <> c.vec_id
QUALIFY rank <= {K}
"""


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def quantize(vector: Column, scale: int = SCALE) -> Column:
    """Quantize each element x to floor(``scale`` * x), raising on int64 overflow. Return null unless all are finite."""

    def quantize_element(value: Column) -> Column:
        scaled = value.cast("double") * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(
            raise_error("a scaled component does not fit 64 bits")
        )

    return when(is_finite(vector), transform(vector, quantize_element))


def _exact_inner_products(
    left: np.ndarray, right: np.ndarray, magnitude_bounds: np.ndarray
) -> np.ndarray:
    """Compute exact row-wise inner products. Raise above the int64 range, and clamp to its minimum below it."""
    scores = np.einsum("ij,ij->i", left, right)
    for i in np.flatnonzero(magnitude_bounds >= 2.0**62):
        score = left[i].astype(object) @ right[i].astype(object)
        if score >= 1 << 63:
            raise OverflowError(_OVERFLOW_MESSAGE)
        scores[i] = max(score, _NO_LOWER_BOUND)
    return scores


def _to_float_bounds(lower_bounds: np.ndarray) -> np.ndarray:
    return np.where(lower_bounds == _NO_LOWER_BOUND, -np.inf, lower_bounds)


@dataclass(frozen=True)
class TopKSearch:
    """Per-task top-k search. ``basis`` holds the singular vectors; the partial-sum bound uses the first ``head``."""

    k: int
    basis: np.ndarray
    head: int

    def _split(
        self, vectors: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the vectors, their norms, and (head, residual norm, slack) rows whose inner products bound scores."""
        matrix = as_matrix(vectors, len(self.basis))
        rotated = matrix @ self.basis
        norms = np.linalg.norm(rotated, axis=1)
        residual_norms = np.linalg.norm(rotated[:, self.head :], axis=1)
        return (
            matrix,
            norms,
            np.column_stack(
                [rotated[:, : self.head], residual_norms, norms * _TOLERANCE**0.5]
            ),
        )

    def best(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the top k candidates for each query, among those scoring at least its ``floor``."""
        candidates = candidates.sort_by(
            [("length", "descending"), ("vec_id", "ascending")]
        )
        query_ids = queries["query_id"].to_numpy()
        vec_ids = candidates["vec_id"].to_numpy()
        query_matrix, query_norms, query_bounds = self._split(queries["vector"])
        vec_matrix, vec_norms, vec_bounds = self._split(candidates["vector"])
        min_scores = queries["floor"].to_numpy().copy()
        top_k = np.empty((3, 0), np.int64)
        start = 0
        pairs_per_batch = max(_VALUE_BATCH_SIZE // len(self.basis), 1)
        while start < len(vec_ids):
            thresholds = _to_float_bounds(min_scores)
            active = np.flatnonzero(
                query_norms * vec_norms[start] * (1 + _TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            # Start with small batches, while the thresholds are still too low to prune effectively.
            end = start + min(start + 4 * self.k, _CANDIDATE_BATCH_SIZE)
            rows, cols = np.nonzero(
                query_bounds[active] @ vec_bounds[start:end].T
                >= thresholds[active, None]
            )
            results = [top_k]
            for i in range(0, len(rows), pairs_per_batch):
                query_idx = active[rows[i : i + pairs_per_batch]]
                vec_idx = start + cols[i : i + pairs_per_batch]
                query_idx, vec_idx = np.stack([query_idx, vec_idx])[
                    :, vec_ids[vec_idx] != query_ids[query_idx]
                ]
                scores = _exact_inner_products(
                    query_matrix[query_idx],
                    vec_matrix[vec_idx],
                    query_norms[query_idx] * vec_norms[vec_idx],
                )
                results.append(
                    np.stack([query_idx, vec_ids[vec_idx], scores])[
                        :, scores >= min_scores[query_idx]
                    ]
                )
            top_k = np.concatenate(results, axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            kth_best = top_k[:, ranks == self.k - 1]
            min_scores[kth_best[0]], top_k, start = (
                kth_best[2],
                top_k[:, ranks < self.k],
                end,
            )
        query_keys = queries.select(["key", "query_id"]).take(top_k[0])
        return query_keys.append_column("vec_id", [top_k[1]]).append_column(
            "score", [top_k[2]]
        )

    def scan(
        self, broadcast_queries: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run the broadcast queries against each batch of candidates."""
        for batch in batches:
            for start in range(0, len(broadcast_queries.value), _QUERY_BATCH_SIZE):
                yield from self.best(
                    broadcast_queries.value.slice(start, _QUERY_BATCH_SIZE),
                    pa.table(batch),
                ).to_batches()


def _fit_search(candidates: DataFrame, width: int, k: int) -> TopKSearch:
    """Compute the singular vectors from the candidates' Gram matrix, whose size depends only on ``width``."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = as_matrix(batch["vector"], width).astype(np.float64)
            gram += matrix.T @ matrix
        yield pa.record_batch({"entry": np.arange(gram.size), "value": gram.ravel()})

    entries_df = candidates.select("vector").mapInArrow(
        compute_partition_gram, "entry long, value double"
    )
    totals = entries_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(width * width)
    gram[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    basis, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return TopKSearch(
        k,
        basis,
        int(np.searchsorted(np.cumsum(energies), _HEAD_ENERGY * energies.sum())) + 1,
    )


def _prepare_vectors(df: DataFrame, id_col: str) -> DataFrame:
    vectors_df = df.select(
        col(id_col).cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return (
        vectors_df.filter(is_finite(col("vector")))
        .distinct()
        .withColumn("length", _l2_norm(col("vector")))
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(col("rank") <= k)


def _search_query_batch(
    queries: DataFrame, blocks_df: DataFrame, last_block: int, search: TopKSearch
) -> DataFrame:
    """Find the global top k for a bounded batch of queries. Each iteration prunes using the scores found so far."""
    sc = queries.sparkSession.sparkContext
    no_lower_bound = lit(_NO_LOWER_BOUND).cast("long")
    query_state_df = queries.withColumn("floor", no_lower_bound)
    top_k_df = None
    start = 0
    end = 1
    while start <= last_block:
        table = query_state_df.toArrow()
        min_norms = _to_float_bounds(table["floor"].to_numpy()) / np.maximum(
            table["length"].to_numpy() * (1 + _TOLERANCE), 1
        )
        scan_filter = col("block").between(start, end - 1) & (
            col("length") >= float(min_norms.min(initial=np.inf))
        )
        broadcast_queries = sc.broadcast(table)
        matches_df = blocks_df.filter(scan_filter).mapInArrow(
            partial(search.scan, broadcast_queries), _RESULT_SCHEMA
        )
        top_k_df = materialize(
            _select_top_k(
                (
                    matches_df
                    if top_k_df is None
                    else matches_df.union(top_k_df.drop("rank"))
                ),
                search.k,
            )
        )
        broadcast_queries.destroy()
        min_scores_df = top_k_df.filter(col("rank") == search.k).select("key", "score")
        query_state_df = (
            queries.join(min_scores_df, "key", "left")
            .withColumn("floor", coalesce("score", no_lower_bound))
            .drop("score")
        )
        start, end = end, end * _BLOCK_GROWTH
    return top_k_df


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = K,
    query_rows: int | None = None,
    candidate_rows: int = 16_384,
) -> DataFrame:
    """Find the top ``k`` candidates (``vec_id``, ``vector``) by inner product per query (``query_id``, ``vector``).

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id, and a
    candidate with the same id as the query is excluded. Rows with a null id, vector or element are dropped, rows are
    deduplicated, and other columns are ignored. If either input is empty, the result is empty. Vectors are integer
    arrays of any dimension, zero-padded as needed. The search fails only if a returned score would overflow int64.

    ``candidate_rows`` is the block size. ``query_rows`` is the broadcast batch size, by default fitting ``WAVE_BYTES``.
    """
    metric_exprs = {"count": count("*"), "width": F.max(size("vector"))}
    keyed_df = _prepare_vectors(queries, "query_id").withColumn(
        "key", content_key(col("query_id"), col("vector"))
    )
    queries, query_metrics = materialize_and_measure(keyed_df, **metric_exprs)
    candidates, candidate_metrics = materialize_and_measure(
        _prepare_vectors(candidates, "vec_id"), **metric_exprs
    )
    width = max(query_metrics["width"] or 1, candidate_metrics["width"] or 1)
    search = _fit_search(candidates, width, k)

    partitioned_df = candidates.repartitionByRange(
        ceil(candidate_metrics["count"] / candidate_rows) or 1, desc("length"), "vec_id"
    )
    blocks_df, block_metrics = materialize_and_measure(
        partitioned_df.withColumn("block", spark_partition_id()), last=F.max("block")
    )
    num_batches = (
        ceil(
            query_metrics["count"]
            / (query_rows or max(WAVE_BYTES // (8 * width + 64), 1))
        )
        or 1
    )
    batch_id = pmod(xxhash64("key"), lit(num_batches))
    results = (
        _search_query_batch(
            queries.filter(batch_id == i), blocks_df, block_metrics["last"] or 0, search
        )
        for i in range(num_batches)
    )
    score = when(col("score") > _NO_LOWER_BOUND, col("score")).otherwise(
        raise_error(_OVERFLOW_MESSAGE)
    )
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", score.alias("score")
    )


def run_top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings and find the top five neighbors by inner product for every fiftieth ``vec_id``."""
    vectors_df = read_embeddings(spark, data_dir).select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    queries = vectors_df.filter(col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors_df)
