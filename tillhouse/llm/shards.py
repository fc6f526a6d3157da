"""Write token ids to binary shards in training order.

Documents are packed into sequences, and a keyed Feistel permutation assigns each sequence a slot. This gives a full,
invertible shuffle without a lookup table or global sort. Each range of slots is stored as one shard of fixed-size
records, so a reader can scan the shards sequentially and resume from any slot with a seek.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from hashlib import blake2b
from itertools import groupby
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tillhouse.llm.arrays import (
    as_bytes,
    splitmix64,
    split_batches,
    align_batches_to_groups,
)
from tillhouse.llm.bpe import Vocabulary
from tillhouse.llm.packing import chunk_documents, pack
from tillhouse.llm.tables import read_documents, releasing_shuffles
from tillhouse.operators.joins import LookupTable
from tillhouse.sources import folders
from tillhouse.sources.scratch import (
    materialize,
    materialize_and_measure,
    create_scratch_path,
)

MANIFEST = "manifest.json"

_INDEX_SCHEMA = "slot long, shard long, byte_offset long, sequence long, n_tokens long, doc_ids array<long>, ids_crc32 long"

Batches = Iterator[pa.RecordBatch]


class FeistelPermutation:
    """A keyed permutation of the integers in ``[0, size)``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range results are permuted again
    (cycle-walking), which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str, rounds: int = 8) -> None:
        self.size = size
        self._half = max(((size - 1).bit_length() + 1) // 2, 1)
        digests = (
            blake2b(f"{i}:{key}".encode(), digest_size=8).digest()
            for i in range(rounds)
        )
        self._keys = np.frombuffer(b"".join(digests), "<u8")

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._keys)

    def backward(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(numbers, self._keys[::-1])

    def _walk(self, numbers: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        numbers = numbers.astype(np.uint64)
        mask = (1 << self._half) - 1
        if (numbers >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(numbers))
        while len(pending):
            left = numbers[pending] >> self._half
            right = numbers[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64(right ^ key) & mask)
            # The final swap of the halves makes the network its own inverse when the round keys are reversed.
            numbers[pending] = right << self._half | left
            pending = pending[numbers[pending] >= self.size]
        return numbers.astype(np.int64)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. Written as the manifest once all shards are complete."""

    sequences: int
    sequence_length: int
    id_type: str
    shard_sequences: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folders.to_arrow_uri(folder) if ":/" in folder else os.path.abspath(folder)
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _build_padded_sequences(
    pieces: Batches, layout: ShardLayout, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Assemble chunks, sorted by slot and offset, into sequences. Yield their index rows and padded token ids."""
    for batch, bounds in align_batches_to_groups(
        split_batches(pieces, "ids"), ["slot"]
    ):
        token_counts = np.add.reduceat(batch["length"].to_numpy(), bounds[:-1])
        first_chunks = batch.take(bounds[:-1])
        records = np.full(
            (len(token_counts), layout.sequence_length), end_id, layout.id_type
        )
        records[np.arange(layout.sequence_length) < token_counts[:, None]] = as_bytes(
            batch["ids"]
        )[0].view(layout.id_type)
        shards, record_indices = np.divmod(
            first_chunks["slot"].to_numpy(), layout.shard_sequences
        )
        index_columns = {
            "slot": first_chunks["slot"],
            "shard": shards,
            "byte_offset": record_indices * layout.stride,
            "sequence": first_chunks["sequence_id"],
            "n_tokens": token_counts,
            "doc_ids": pa.ListArray.from_arrays(
                bounds.astype(np.int32), batch["doc_id"]
            ),
            "ids_crc32": pa.array(map(crc32, records), pa.int64()),
        }
        yield pa.record_batch(index_columns), records


def _write_shards(
    pieces: DataFrame,
    places: DataFrame,
    shards: range,
    layout: ShardLayout,
    end_id: int,
    folder: str,
) -> DataFrame:
    """Write a range of shards, one task per shard, and return their sequence index."""
    uri = folders.to_arrow_uri(folder)

    def write_partition(batches: Batches) -> Batches:
        fs, root = FileSystem.from_uri(uri)
        for shard, group in groupby(
            _build_padded_sequences(batches, layout, end_id),
            lambda item: item[0]["shard"][0].as_py(),
        ):
            # Shards are committed atomically via a temp file, so a retried task or job can skip any that already exist.
            temp_path = f"{root}/_attempt-{uuid4().hex}"
            target_path = f"{root}/{_shard_name(shard)}"
            is_new = fs.get_file_info(target_path).type == FileType.NotFound
            with (
                fs.open_output_stream(temp_path, compression=None)
                if is_new
                else pa.MockOutputStream()
            ) as file:
                for index_batch, records in group:
                    file.write(records.tobytes())
                    yield index_batch
            if is_new:
                fs.move(temp_path, target_path)

    partition_id = (
        call_function("div", col("slot"), lit(layout.shard_sequences)) - shards[0]
    ).cast("int")
    slot_lookup = LookupTable(
        places.filter(partition_id.between(0, len(shards) - 1)), ["number"], lit(1)
    )
    shard_chunks = slot_lookup.attach(pieces, sparse=True).filter(
        col("slot").isNotNull()
    )
    partitioned = shard_chunks.repartitionById(
        len(shards), partition_id
    ).sortWithinPartitions("slot", "offset")
    return materialize(partitioned.mapInArrow(write_partition, _INDEX_SCHEMA))


def _claim_folder(spark: SparkSession, folder: str, *contents: object) -> None:
    """Mark the folder with a hash of ``contents``. A non-empty folder can be resumed only if its marker matches."""
    marker_path = f"{folder}/_contents-{blake2b(repr(contents).encode(), digest_size=16).hexdigest()}"
    if (
        existing_paths := folders.children(spark, folder)
    ) and marker_path not in existing_paths:
        raise FileExistsError(
            f"{folder} holds something other than the first shards of this corpus and key"
        )
    folders.make_folder(spark, marker_path)


def write_training_order(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    key: str,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    end_id: int = 0,
    waves: int = 4,
) -> DataFrame:
    """Write the documents to ``folder`` as shuffled sequences and return an index of sequence locations.

    Sequences are built by ``packing`` and padded with ``end_id``. That token also terminates every document, and is the
    only token produced by a null or empty one. Duplicate rows are kept, document ids may be null, and other columns are
    ignored. Empty input writes only the manifest. Token ids use two bytes if the vocabulary allows, otherwise four.

    Output is deterministic for the same documents and ``key``, regardless of partitioning. The folder may therefore be
    new, empty, or left by an interrupted write of the same input, in which case completed shards are kept. Shards are
    written in up to ``waves`` passes, so the shuffle holds only one pass's share of the corpus at a time.
    """
    spark = documents.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} is complete already")

    id_type = "<u2" if max(vocabulary.size - 1, end_id) < 1 << 16 else "<u4"
    raw_chunks = chunk_documents(
        documents, vocabulary, sequence_length, end_id, np.dtype(id_type)
    )
    chunks = materialize(
        raw_chunks.withColumn("number", monotonically_increasing_id()), "zstd"
    )
    packed, metrics = materialize_and_measure(
        pack(chunks.drop("ids"), sequence_length),
        sequences=F.max("sequence_id") + 1,
        digest=bit_xor(xxhash64("sequence_id", "offset", "ids_crc32")),
    )
    layout = ShardLayout(
        metrics["sequences"] or 0, sequence_length, id_type, shard_sequences, key
    )
    permutation = FeistelPermutation(layout.sequences, key)
    _claim_folder(spark, folder, layout, end_id, metrics["digest"])

    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequence_ids.to_numpy()))

    slot = arrow_udf(assign_slots, "long")("sequence_id").alias("slot")
    assignments = materialize(packed.select("number", "sequence_id", "offset", slot))
    chunks = chunks.select("number", "doc_id", "length", "ids")
    shards = range(layout.shards)
    step = max(-(-layout.shards // waves), 1)
    with releasing_shuffles(spark):
        index_parts = [
            _write_shards(
                chunks,
                assignments,
                shards[start : start + step],
                layout,
                end_id,
                folder,
            )
            for start in shards[::step]
        ]

    fs, root = _resolve_filesystem(folder)
    with fs.open_output_stream(f"{root}/{MANIFEST}") as file:
        file.write(json.dumps(asdict(layout)).encode())
    return reduce(
        DataFrame.unionByName, index_parts, spark.read.schema(_INDEX_SCHEMA).parquet()
    )


def read_training_order(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the sequences in ``folder`` in training order, starting at ``first_slot``. Used by the trainer."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as file:
        layout = ShardLayout(**json.loads(file.read()))
    first_shard, records_to_skip = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := file.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)


def run_training_shards(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    vocabulary_path: str | None = None,
    key: str = "epoch 0",
) -> DataFrame:
    """Write all documents as shards in training order, by default to a scratch path, and return the sequence index."""
    documents = read_documents(spark, data_dir)
    return write_training_order(
        documents,
        Vocabulary(vocabulary_path),
        folder or create_scratch_path(spark),
        key,
    )
