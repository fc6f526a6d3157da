"""Pack documents into as few training sequences as possible, splitting only those that exceed the sequence capacity.

At most two chunks longer than a third of the capacity fit in a sequence, so those are paired by greedy matching. The
rest are placed by best-fit decreasing bin packing. Both steps treat chunks of equal length as interchangeable, so the
plan is computed from a length histogram with at most ``capacity`` entries, and each chunk's position follows from its
rank among chunks of the same length. The result is as tight as packing all chunks on a single machine.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.bpe import TOKEN_ID_DTYPE, Vocabulary
from tillhouse.llm.tables import as_row_struct, doc_id, read_documents, sanitized_text
from tillhouse.sources.scratch import materialize, materialize_and_measure

CAPACITY = 2048
END_ID = 0

_RANKED_PER_TASK = 100_000


class Placement(NamedTuple):
    """Assigns ``count`` equal-length chunks, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class PackingPlan:
    """Chunk placements computed from a length histogram. Sequences are tracked in ranges with equal free space."""

    def __init__(self, length_counts: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        self.placements: list[Placement] = []
        self._counts = length_counts
        self._left = dict(length_counts)
        self._runs_by_gap: dict[int, list[range]] = defaultdict(list)
        lengths = sorted(length_counts, reverse=True)
        self._match([length for length in lengths if 3 * length > capacity])
        for length in lengths:
            self._best_fit(length)

    def _match(self, large_lengths: list[int]) -> None:
        """Greedily pair the longest chunk with the longest one that fits with it, maximizing the number of pairs."""
        for length in large_lengths:
            for paired_length in (
                other
                for other in large_lengths
                if other <= min(length, self.capacity - length)
            ):
                num_pairs = (
                    self._left[length] // 2
                    if paired_length == length
                    else min(self._left[length], self._left[paired_length])
                )
                self._fill(
                    self._open(num_pairs),
                    self.capacity,
                    (length, 1),
                    (paired_length, 1),
                )
            self._fill(self._open(self._left[length]), self.capacity, (length, 1))

    def _best_fit(self, length: int) -> None:
        while self._left[length]:
            free_space = next(
                (gap for gap in range(length, self.capacity) if self._runs_by_gap[gap]),
                self.capacity,
            )
            # After taking one chunk, a sequence remains the best fit for this length until it runs out of space.
            per_sequence = min(free_space // length, self._left[length])
            num_sequences = self._left[length] // per_sequence
            sequence_ids = (
                self._runs_by_gap[free_space].pop()
                if free_space < self.capacity
                else self._open(num_sequences)
            )
            if len(sequence_ids) > num_sequences:
                self._runs_by_gap[free_space].append(sequence_ids[num_sequences:])
            self._fill(sequence_ids[:num_sequences], free_space, (length, per_sequence))

    def _open(self, count: int) -> range:
        self.sequences += count
        return range(self.sequences - count, self.sequences)

    def _fill(
        self, sequence_ids: range, free_space: int, *allocations: tuple[int, int]
    ) -> None:
        if not sequence_ids:
            return
        for length, per_sequence in allocations:
            rank = self._counts[length] - self._left[length]
            self.placements.append(
                Placement(
                    length,
                    rank,
                    len(sequence_ids) * per_sequence,
                    sequence_ids.start,
                    per_sequence,
                    self.capacity - free_space,
                )
            )
            self._left[length] -= len(sequence_ids) * per_sequence
            free_space -= length * per_sequence
        self._runs_by_gap[free_space].append(sequence_ids)


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_dtype: np.dtype = TOKEN_ID_DTYPE,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into ``capacity``-token chunks (the first may be shorter).

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, and ``ids_crc32`` (a checksum of the 32-bit ids).
    Null or empty text yields only ``end_id``. Duplicate rows are preserved, document ids may be null, other columns are
    ignored, and empty input gives empty output.
    """
    numeric_fields = {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
    fields = numeric_fields | {"ids": pa.binary(), "ids_crc32": pa.int64()}

    def chunk_document(document_id: int | None, text: str) -> Iterator[tuple]:
        token_ids = np.concatenate(
            [vocabulary.encode(text), np.array([end_id], TOKEN_ID_DTYPE)],
            dtype=TOKEN_ID_DTYPE,
        )
        for chunk_idx, stop in enumerate(
            range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        ):
            chunk = token_ids[max(stop - capacity, 0) : stop]
            yield document_id, chunk_idx, stop - len(chunk), len(chunk), chunk.astype(
                id_dtype, copy=False
            ).tobytes(), crc32(chunk)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows = [
                row
                for document in zip(*batch.to_pydict().values())
                for row in chunk_document(*document)
            ]
            yield pa.record_batch(list(zip(*rows)), pa.schema(fields))

    schema = (
        "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long"
    )
    return documents.select(doc_id(), sanitized_text()).mapInArrow(
        chunk_batches, schema
    )


def pack(chunks_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` column, overwriting any columns with those names.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length, including duplicate
    rows, get distinct positions. Both columns are null if the length is null or outside 1 to ``capacity``.
    Equal-length chunks are ranked by a hash of ``doc_id`` and ``piece``, then by ``ids_crc32``, using whichever of those
    columns exist. This keeps their positions independent of the input partitioning.
    """
    spark = chunks_df.sparkSession
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    hash_cols = [name for name in ("doc_id", "piece") if name in chunks_df.columns] or [
        monotonically_increasing_id()
    ]
    sort_key = struct(
        xxhash64(*hash_cols).alias("hash"),
        *{"ids_crc32"}.intersection(chunks_df.columns),
    ).alias("place")
    keyed_df = chunks_df.select(
        valid_length.alias("length"), sort_key, as_row_struct(chunks_df)
    )
    materialized_df, metrics = materialize_and_measure(keyed_df, count=F.count("*"))
    # Rank within hash ranges to avoid skew: even a very common length need not be sorted in a single task.
    range_bits = max((metrics["count"] // _RANKED_PER_TASK).bit_length(), 5)
    materialized_df = materialized_df.withColumn(
        "part", shiftright("place.hash", 64 - range_bits)
    )
    counts_df = materialize(materialized_df.groupBy("length", "part").count())
    plan = PackingPlan(
        dict(counts_df.dropna().groupBy("length").agg(F.sum("count")).collect()),
        capacity,
    )
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    table = pa.Table.from_pylist(
        [placement._asdict() for placement in plan.placements], schema
    )
    placements_df = spark.createDataFrame(table).withColumnRenamed(
        "length", "placed_length"
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    local_rank = (
        row_number().over(Window.partitionBy("length", "part").orderBy("place")) - 1
    )
    ranked_df = materialized_df.withColumn("in_part", local_rank).join(
        counts_df.select("length", "part", rank_offset.alias("earlier")).hint("merge"),
        ["length", "part"],
        "left",
    )
    relative_rank = col("earlier") + col("in_part") - col("first_rank")
    # The plan is safe to broadcast because its size depends only on the capacity.
    join_condition = (col("length") == col("placed_length")) & relative_rank.between(
        0, col("count") - 1
    )
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("per_sequence")
    )
    row = col("row").withField("sequence_id", sequence_id)
    row = row.withField(
        "offset",
        col("first_offset") + relative_rank % col("per_sequence") * col("length"),
    )
    return (
        ranked_df.join(broadcast(placements_df), join_condition, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with concatenated ``ids``, ``doc_ids`` and chunk ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def packing_layout(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY
) -> DataFrame:
    """Return the sequence and offset of every document chunk, with a checksum in place of its token ids."""
    return pack(chunk_documents(documents, vocabulary, capacity).drop("ids"), capacity)


def run_packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each chunk's position."""
    return packing_layout(read_documents(spark, data_dir), Vocabulary(vocabulary_path))
