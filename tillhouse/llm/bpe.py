"""Encode and decode text with a byte-level BPE vocabulary, using a tree merge for long texts.

A long text is recursively split in half, regardless of token boundaries. The leaves are encoded in parallel, then
merged bottom-up by re-encoding a growing window around each split point until it matches both sides.

The merge is exact. A token sequence is the encoding of its text if each adjacent pair is, and whether two tokens may
merge at all depends only on a few surrounding characters. After a merge, every pair comes from an encoding that had
the same local context as the full text.

Token ids are stored as binary values of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    length,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from tillhouse.llm.arrays import as_bytes, split_batches
from tillhouse.llm.tables import content_key, doc_id, read_documents, sanitized_text

VOCABULARY_FILE = "byte_bpe_50k.json"
LEAF_CHARS = 32_768
TOKEN_ID_DTYPE = np.dtype("<u4")

# The pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
_PRETOKENIZE_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# Unicode whitespace characters.
_WHITESPACE_CHARS = "\t-\r \x85\xa0  -     　"
_MAX_SAFE_RUN_LENGTH = 100_000

Batches = Iterator[pa.RecordBatch]


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are stored as is, the rest as characters from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        model["type"] != "BPE"
        or spec["normalizer"]
        or not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError(
            "the vocabulary must be byte-level BPE, without a normalizer or an added space"
        )
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in merges]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(
            "the vocabulary must number its tokens in the order of their merges"
        )
    if any(
        token[option]
        for token in spec["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ):
        raise ValueError("added tokens must be matched literally")


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Repeatedly halve a text into equal-depth leaves of at most ``leaf_chars`` characters."""
    leaves = [text]
    while max(map(len, leaves)) > leaf_chars:
        leaves = [
            half
            for leaf in leaves
            for half in (leaf[: len(leaf) // 2], leaf[len(leaf) // 2 :])
        ]
    return leaves


class Vocabulary:
    """A vocabulary in the ``tokenizers`` file format that produces the same token ids as that library.

    The file is read on the driver and shipped to the executors. If ``path`` is omitted, it is loaded from the directory
    in the ``TOKENIZER_DIR`` environment variable. Special tokens are recognised in the text but never added.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
            encoding="utf-8",
        ) as file:
            spec = json.load(file)
        _require_byte_level(spec)
        byte_decoder = _build_byte_decoder()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        tokens = {
            id_: bytes(map(byte_decoder.get, text))
            for text, id_ in spec["model"]["vocab"].items()
            if text not in self.special
        }
        tokens |= {id_: text.encode() for text, id_ in self.special.items()}
        self.size = max(tokens) + 1
        # All out-of-vocabulary ids map to one extra, empty entry.
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(self.size + 1)], pa.large_binary()
        )
        # Tokens are at least one byte long, so this many cover all the context that can affect a word boundary.
        self._margin = 2 * (
            16 + max((len(text.encode()) for text in self.special), default=0)
        )

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        special_ids = set(self.special.values())
        ranks = {
            token: id_
            for id_, token in enumerate(self._tokens.to_pylist())
            if token and id_ not in special_ids
        }
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special,
        )

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_merger"}

    def encode_leaf(self, text: str) -> np.ndarray:
        """Encode a text to token ids directly, without a tree merge."""
        parts = [text]
        if len(text) > _MAX_SAFE_RUN_LENGTH:
            # The pre-tokenization regex overflows its stack on a very long whitespace run, unless it ends the text.
            not_special = "".join(f"(?!{re.escape(token)})" for token in self.special)
            parts = re.split(
                f"(?<=[{_WHITESPACE_CHARS}]{{2}})(?=[{_WHITESPACE_CHARS}]{not_special}[^{_WHITESPACE_CHARS}])",
                text,
            )
        return np.concatenate(
            [
                self._merger.encode_to_numpy(part, allowed_special="all")
                for part in parts
            ],
            dtype=TOKEN_ID_DTYPE,
        )

    def encode(self, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
        """Encode a text of any length to token ids within a single task."""
        return self.concatenate(
            [self.encode_leaf(leaf) for leaf in split_into_leaves(text, leaf_chars)]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        return (
            as_bytes(self._tokens.take(np.minimum(ids, self.size)))[0]
            .tobytes()
            .decode(errors="replace")
        )

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive leaves into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = max(len(left) - radius, 0)
            end = min(radius, len(right))
            while start > 0 and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            window = self.encode_leaf(
                self.decode(np.concatenate([left[start:], right[:end]]))
            )
            left_matches = start == 0 or np.array_equal(
                window[:margin], left[start : start + margin]
            )
            right_matches = end == len(right) or np.array_equal(
                window[-margin:], right[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], window, right[end:]])
            radius *= 2

    def _continues_character(self, id_: int) -> bool:
        return self._tokens[id_].as_py()[0] & 0xC0 == 0x80


def _serialize_ids(sequences: Sequence[np.ndarray]) -> pa.Array:
    return pa.array([ids.tobytes() for ids in sequences], pa.binary())


def _encode_leaves(
    long_texts: DataFrame, vocabulary: Vocabulary, leaf_chars: int
) -> DataFrame:
    """Encode leaves in parallel, returning each distinct document's row count (``copies``) and encoded ``leaves``."""

    def split_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            trees = [
                split_into_leaves(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            doc_keys = batch.select(["doc_id", "key"]).take(
                np.repeat(np.arange(len(trees)), list(map(len, trees)))
            )
            positions = pa.array(
                [position for tree in trees for position in range(len(tree))],
                pa.int32(),
            )
            leaves = pa.array([leaf for tree in trees for leaf in tree], pa.string())
            yield doc_keys.append_column("place", positions).append_column(
                "text", leaves
            )

    def encode(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            ids = _serialize_ids(
                [vocabulary.encode_leaf(text) for text in batch["text"].to_pylist()]
            )
            yield batch.drop_columns("text").append_column("ids", ids)

    keyed = long_texts.select(
        "doc_id", content_key(col("doc_id"), col("text")).alias("key"), "text"
    )
    leaves = keyed.mapInArrow(
        split_texts, "doc_id long, key binary, place int, text string"
    )
    # This aggregation both shuffles the leaves across tasks and deduplicates them before encoding.
    distinct_leaves = leaves.groupBy("doc_id", "key", "place", "text").agg(
        count("*").alias("copies")
    )
    encoded = distinct_leaves.mapInArrow(
        encode, "doc_id long, key binary, place int, copies long, ids binary"
    )
    ordered_ids = sort_array(collect_list(struct("place", "ids")))["ids"]
    return encoded.groupBy("doc_id", "key", "copies").agg(ordered_ids.alias("leaves"))


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, plus the ``decoded`` text if ``round_trip`` is set.

    Null text is treated as empty and yields no tokens. Duplicate rows are preserved, ``doc_id`` may be null, and other
    columns are ignored. A text of at most ``leaf_chars`` bytes is a single leaf and is not shuffled. Token ids do not
    depend on the leaf size. Empty input returns no rows.
    """
    schema = "doc_id long, ids binary" + (", decoded string" if round_trip else "")

    def build_batch(doc_ids: pa.Array, sequences: list[np.ndarray]) -> pa.RecordBatch:
        columns = {"doc_id": doc_ids, "ids": _serialize_ids(sequences)}
        if round_trip:
            columns["decoded"] = pa.array(
                map(vocabulary.decode, sequences), pa.string()
            )
        return pa.record_batch(columns)

    def encode_short(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield build_batch(
                batch["doc_id"],
                [vocabulary.encode_leaf(text) for text in batch["text"].to_pylist()],
            )

    def merge_leaves(batches: Batches) -> Batches:
        for batch in batches:
            for i, (copies, leaves) in enumerate(
                zip(batch["copies"].to_pylist(), batch["leaves"])
            ):
                ids = vocabulary.concatenate(
                    [np.frombuffer(leaf, TOKEN_ID_DTYPE) for leaf in leaves.as_py()]
                )
                merged = build_batch(batch["doc_id"][i : i + 1], [ids])
                yield from (merged for _ in range(copies))

    texts = documents.select(doc_id(), sanitized_text())
    is_long = octet_length("text") > leaf_chars
    trees = _encode_leaves(texts.filter(is_long), vocabulary, leaf_chars)
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_short, schema)
        .unionByName(trees.mapInArrow(merge_leaves, schema))
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. Null ``ids`` decode to empty text."""

    def decode(sequences: pa.Array) -> pa.Array:
        return pa.array(
            (
                vocabulary.decode(np.frombuffer(ids.as_py() or b"", TOKEN_ID_DTYPE))
                for ids in sequences
            ),
            pa.string(),
        )

    return encoded.withColumn("text", arrow_udf(decode, "string")("ids"))


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the SHA-256 digests of both results."""
    return encode_documents(
        read_documents(spark, data_dir), Vocabulary(vocabulary_path), round_trip=True
    ).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
