"""Test BPE encoding, sequence packing and sharding against ``tokenizers`` and sequential reference implementations."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, packing, shards
from tillhouse.llm.tables import read_documents

FRAGMENTS = [
    "a",
    "the",
    " ",
    "\n",
    "\xa0",
    "'",
    "'s",
    "'ll",
    "!",
    "-",
    "0",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
    "<|end",
]


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, bpe.TOKEN_ID_DTYPE).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 2, 3, 170, 1001])),
        max_size=12,
    ),
    st.integers(20, 900),
)
def test_split_encoding_matches_full_text_encoding(
    vocabulary, tokenizer, runs, leaf_chars
):
    text = "".join(fragment * repeat_count for fragment, repeat_count in runs)
    ids = vocabulary.encode(text, leaf_chars)
    assert ids.tolist() == encode_text(tokenizer, text)
    assert vocabulary.decode(ids) == text


def test_encodes_long_runs_without_split_points(vocabulary, tokenizer):
    for text in (
        "a" * 150_001,
        "x" + "\n" * 1_200_001 + "y",
        " " * 120_000 + "<|endoftext|>",
    ):
        assert (
            vocabulary.encode(text).tolist()
            == vocabulary.encode_leaf(text).tolist()
            == encode_text(tokenizer, text)
        )


def test_decode_handles_invalid_utf8_and_unknown_ids(vocabulary, tokenizer):
    ids = [*encode_text(tokenizer, "😀")[:1], 64, 70_000, 50_256]
    assert vocabulary.decode(np.array(ids)) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_documents_round_trip(spark, vocabulary, tokenizer, rows):
    encoded_df = bpe.encode_documents(
        documents(spark, rows), vocabulary, leaf_chars=300
    )
    expected = sort_rows(
        (id_, pack_ids(encode_text(tokenizer, text)), text or "") for id_, text in rows
    )
    assert (
        collect_sorted_tuples(bpe.decode_documents(encoded_df, vocabulary)) == expected
    )


def test_round_trip_digests_match_tokenizer_on_sample_data(spark, tokenizer, small_dir):
    expected = []
    for id_, text in (
        read_documents(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = encode_text(tokenizer, text)
        digests = (
            hashlib.sha256(value).hexdigest()
            for value in (pack_ids(ids), tokenizer.decode(ids, False).encode())
        )
        expected.append((id_, len(ids), *digests))
    assert collect_sorted_tuples(bpe.run_bpe_round_trip(spark, small_dir)) == sort_rows(
        expected
    )


def reference_sequence_loads(lengths: list[int], capacity: int) -> list[int]:
    """Run the same packing algorithm one chunk at a time and return the sorted token counts per sequence."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    loads = []
    while large_lengths:
        loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max((load for load in loads if load + length <= capacity), default=0)
        if best_fit:
            loads.remove(best_fit)
        loads.append(best_fit + length)
    return sorted(loads)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_sequential_packing(lengths):
    loads = Counter()
    for placement in packing.PackingPlan(Counter(lengths), 30).placements:
        for i in range(placement.count):
            loads[
                placement.first_sequence + i // placement.per_sequence
            ] += placement.length
    assert sorted(loads.values()) == reference_sequence_loads(lengths, 30)


@pytest.mark.parametrize(
    "rows",
    [
        [
            *edge_case_documents(),
            *((id_, generate_text(id_, id_)) for id_ in range(120)),
        ],
        [],
    ],
    ids=["odd", "empty"],
)
def test_packed_sequences_contain_each_token_exactly_once(
    spark, vocabulary, tokenizer, rows
):
    chunks_df = packing.pack(
        with_conflicting_columns(
            packing.chunk_documents(documents(spark, rows), vocabulary, 128)
        ),
        128,
    )
    expected = []
    for id_, text in rows:
        ids = [*encode_text(tokenizer, text), 0]
        boundaries = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        expected += [
            (id_, chunk_index, start, end - start, pack_ids(ids[start:end]))
            for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    assert collect_sorted_tuples(
        chunks_df.select("doc_id", "piece", "start", "length", "ids")
    ) == sort_rows(expected)

    sequences = defaultdict(bytes)
    for row in chunks_df.orderBy("offset").collect():
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.ids
    assert sorted(
        len(ids) // 4 for ids in sequences.values()
    ) == reference_sequence_loads([chunk[3] for chunk in expected], 128)
    assert collect_sorted_tuples(
        packing.assemble_sequences(chunks_df).select("sequence_id", "ids")
    ) == sort_rows(sequences.items())


def test_chunks_with_invalid_lengths_are_unassigned(spark):
    chunks_df = spark.createDataFrame([(None,), (0,), (11,), (5,), (5,)], "length int")
    assert collect_sorted_tuples(packing.pack(chunks_df, 10)) == [
        (0, None, None),
        (11, None, None),
        (5, 0, 0),
        (5, 0, 5),
        (None, None, None),
    ]


def test_sequence_count_is_near_lower_bound_on_sample_data(spark, medium_dir):
    num_tokens, num_sequences = (
        packing.run_packed_sequences(spark, medium_dir)
        .selectExpr("sum(length)", "max(sequence_id) + 1")
        .first()
    )
    assert num_tokens / 2048 <= num_sequences <= num_tokens / 2048 * 1.01 + 1


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = shards.FeistelPermutation(size, "key")
    indices = np.arange(size)
    slots = permutation.forward(indices)
    assert sorted(slots) == indices.tolist() == permutation.backward(slots).tolist()


def test_permutation_matches_reference_feistel_network():
    def mix64(value: int) -> int:
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    def permute(index: int) -> int:
        left, right = divmod(index, 32)
        for round_index in range(8):
            key = int.from_bytes(
                hashlib.blake2b(f"{round_index}:key".encode(), digest_size=8).digest(),
                "little",
            )
            left, right = right, left ^ mix64(right ^ key) % 32
        return index if (index := 32 * right + left) < 300 else permute(index)

    assert shards.FeistelPermutation(300, "key").forward(
        np.arange(300)
    ).tolist() == list(map(permute, range(300)))


def test_different_keys_produce_uncorrelated_permutations():
    indices = np.arange(10_000)
    orders = [
        indices,
        *(
            shards.FeistelPermutation(len(indices), key).forward(indices)
            for key in "ab"
        ),
    ]
    assert np.abs(np.corrcoef(orders) - np.eye(3)).max() < 0.05


def test_shards_store_corpus_in_permuted_order(spark, vocabulary, tokenizer, tmp_path):
    rows = edge_case_documents()
    output_dir = str(tmp_path / "with space")
    random.Random(0).shuffle(rows)
    index = (
        shards.write_training_order(
            documents(spark, rows), vocabulary, output_dir, "key", 64, 100
        )
        .orderBy("slot")
        .collect()
    )
    stored = list(shards.read_training_order(output_dir))

    assert [row.slot for row in index] == list(range(len(stored)))
    assert [row.sequence for row in index] == shards.FeistelPermutation(
        len(stored), "key"
    ).backward(np.arange(len(stored))).tolist()
    assert [row.ids_crc32 for row in index] == [zlib.crc32(ids) for ids in stored]
    restored = [
        (row.sequence, pack_ids(stored[row.slot][: row.n_tokens].tolist()))
        for row in index
    ]
    chunks_df = packing.chunk_documents(documents(spark, rows), vocabulary, 64)
    assert sort_rows(restored) == collect_sorted_tuples(
        packing.assemble_sequences(packing.pack(chunks_df, 64)).select(
            "sequence_id", "ids"
        )
    )
    assert not any(stored[row.slot][row.n_tokens :].any() for row in index)
    token_counts = Counter(
        id_ for row in index for id_ in stored[row.slot][: row.n_tokens].tolist()
    )
    assert token_counts == Counter(
        id_ for _, text in rows for id_ in (*encode_text(tokenizer, text), 0)
    )
    assert {id_ for row in index for id_ in row.doc_ids} == {id_ for id_, _ in rows}

    assert (index[250].shard, index[250].byte_offset) == (2, 50 * 128)
    assert np.array_equal(
        list(shards.read_training_order(output_dir, 250)), stored[250:]
    )
    assert not list(shards.read_training_order(output_dir, len(stored)))
    with pytest.raises(FileExistsError):
        shards.write_training_order(
            documents(spark, rows), vocabulary, output_dir, "key"
        )


def test_shard_range_write_is_idempotent(spark, vocabulary, monkeypatch, tmp_path):
    original_write, mtimes = shards._write_shards, []

    def write_twice(*args):
        first_rows = collect_sorted_tuples(original_write(*args))
        mtimes.append(
            {path: path.stat().st_mtime_ns for path in tmp_path.glob("shard-*")}
        )
        retry_df = original_write(*args)
        assert collect_sorted_tuples(retry_df) == first_rows
        return retry_df

    monkeypatch.setattr(shards, "_write_shards", write_twice)
    shards.write_training_order(
        documents(spark, edge_case_documents()),
        vocabulary,
        str(tmp_path),
        "key",
        2048,
        8,
        waves=1,
    )
    assert len(mtimes[0]) > 1 and mtimes[0] == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("shard-*")
    }


def test_resumed_write_produces_same_shards_after_repartitioning(
    spark, vocabulary, monkeypatch, tmp_path
):
    docs_df = documents(
        spark,
        [*edge_case_documents(), *((id_, generate_text(id_, 9)) for id_ in range(300))],
    )
    original_write = shards._write_shards

    def write_and_read(
        name: str, num_partitions: int, key: str = "key"
    ) -> dict[str, bytes]:
        output_dir = tmp_path / name
        shards.write_training_order(
            docs_df.repartition(num_partitions),
            vocabulary,
            str(output_dir),
            key,
            512,
            32,
            waves=2,
        )
        return {path.name: path.read_bytes() for path in output_dir.glob("shard-*")}

    def fail_after_first_batch(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(shards, "_write_shards", fail_after_first_batch)
        write_and_read("stopped", 3)
    completed_mtimes = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "stopped").glob("shard-*")
    }
    with pytest.raises(FileExistsError):
        write_and_read("stopped", 3, "another key")
    assert write_and_read("stopped", 16) == write_and_read("whole", 1)
    assert completed_mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in completed_mtimes.items()
    )


def test_empty_corpus_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        shards.write_training_order(
            documents(spark, []), vocabulary, str(tmp_path), "key"
        ).count()
        == 0
    )
    assert not list(shards.read_training_order(str(tmp_path)))
