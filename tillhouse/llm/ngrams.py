"""Extract n-grams from full texts as 64-bit hashes, and build sparse indicator matrices over a model's vocabulary."""

from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import as_bytes, sliding_uint64, splitmix64, slice_by_size

_SPACE, _LOWER, _UPPER, _DIGIT = range(4)
_ENTRY_BATCH_SIZE = 1 << 19
_STEM_BYTES = range(3, 9)
_STEM_FORMS = (1, 2, 3)
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_byte(byte: int) -> int:
    """Classify a byte as lowercase, uppercase, digit or whitespace. Any other ASCII character is its own class."""
    character = bytes([byte])
    if byte >= 0x80 or character.islower():
        return _LOWER
    return (
        _UPPER
        if character.isupper()
        else _DIGIT if character.isdigit() else _SPACE if byte <= 32 else byte
    )


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)

# Parallel arrays holding each n-gram's text index and hash.
Grams = tuple[np.ndarray, np.ndarray]
Featurizer = Callable[[pa.Array], Grams]


def _join_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = as_bytes(texts)
    return np.insert(data, offsets[1:], ord(" ")), offsets + np.arange(len(offsets))


def _find_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each run of true values in ``mask``."""
    starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
    return (
        np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        ),
        starts,
        ends,
    )


def _hash_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash tokens by their length and their first and last eight bytes."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    mask = _PREFIX_MASKS[np.minimum(lengths, 8)]
    return splitmix64(
        splitmix64(windows[starts] & mask) + lengths.astype(np.uint64)
        ^ windows[np.maximum(ends - 8, starts)] & mask
    )


def _ngrams(rows: np.ndarray, tokens: np.ndarray, max_n: int) -> Iterator[Grams]:
    hashes = tokens
    yield rows, hashes
    for shift in range(1, max_n):
        hashes = splitmix64(hashes[:-1] * np.uint64(3) + tokens[shift:])
        is_same_text = rows[:-shift] == rows[shift:]
        yield rows[shift:][is_same_text], hashes[is_same_text]


def _concat_ngrams(*ngrams: Grams) -> Grams:
    rows, hashes = zip(*ngrams)
    return np.concatenate(rows), np.concatenate(hashes)


def _deduplicate_per_text(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and occurrence count of each distinct (text, n-gram) pair."""
    return np.unique(
        hashes + rows.astype(np.uint64), return_index=True, return_counts=True
    )[1:]


def _tokenize_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, and the text index, start and end of each word (an alphanumeric run)."""
    data, offsets = _join_with_spaces(pc.utf8_lower(texts))
    byte_classes = _BYTE_CLASSES[data]
    is_word_byte = (byte_classes >= _LOWER) & (byte_classes <= _DIGIT)
    # Exclude Latin-1 symbols, general punctuation and symbols, and emoji, by UTF-8 lead byte and sequence length.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return data, *_find_runs(is_word_byte, offsets)


def word_grams(texts: pa.Array) -> Grams:
    """Extract lowercased word unigrams and bigrams."""
    data, rows, starts, ends = _tokenize_words(texts)
    return _concat_ngrams(*_ngrams(rows, _hash_tokens(data, starts, ends), 2))


def stem_grams(texts: pa.Array) -> Grams:
    """Extract word n-grams and stems (short byte prefixes), so that a model generalizes across word forms.

    A stem shared by at least two or three distinct words in a text adds extra features, as that is rarely coincidental.
    """
    data, rows, starts, ends = _tokenize_words(texts)
    word_hashes = _hash_tokens(data, starts, ends)
    distinct_idx, _ = _deduplicate_per_text(rows, word_hashes)
    stem_rows, lengths, prefixes = (
        rows[distinct_idx],
        (ends - starts)[distinct_idx],
        sliding_uint64(data)[starts[distinct_idx]],
    )
    stem_rows, stems = _concat_ngrams(
        *(
            (
                stem_rows[lengths > size],
                splitmix64(prefixes[lengths > size] & _PREFIX_MASKS[size]),
            )
            for size in _STEM_BYTES
        )
    )
    first_idx, form_counts = _deduplicate_per_text(stem_rows, stems)
    stem_groups = (
        (first_idx[form_counts >= min_forms], np.uint64(min_forms))
        for min_forms in _STEM_FORMS
    )
    return _concat_ngrams(
        *_ngrams(rows, word_hashes, 2),
        *((stem_rows[idx], splitmix64(stems[idx] + salt)) for idx, salt in stem_groups),
    )


def style_grams(texts: pa.Array) -> Grams:
    """Extract word n-grams, plus 1- to 3-grams of the shapes of whitespace-delimited tokens.

    A shape encodes the classes of a token's first byte and last two bytes, and its bucketed consecutive repeat count.
    """
    data, offsets = _join_with_spaces(texts)
    byte_classes = _BYTE_CLASSES[data]
    rows, starts, ends = _find_runs(byte_classes != _SPACE, offsets)
    tokens = _hash_tokens(data, starts, ends)
    positions = np.arange(len(starts))
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    log_repeats = np.log2(
        positions - np.maximum.accumulate(positions * is_run_start) + 1
    ).astype(np.uint64)
    shapes = np.minimum(log_repeats, 3)
    for byte_idx in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes << 8 | byte_classes[byte_idx]
    return _concat_ngrams(word_grams(texts), *_ngrams(rows, splitmix64(shapes), 3))


@dataclass(frozen=True)
class IndicatorMatrix:
    """Sparse binary matrix of ``height`` texts by ``width`` features, in coordinate (COO) format sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    height: int
    width: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``: the sum of the feature weights for each text."""
        return _sum_by_group(self.rows, weights, self.features, self.height)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values``: for each feature, the sum of ``values`` over the texts that contain it."""
        return _sum_by_group(self.features, values, self.rows, self.width)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, value_idx: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros(num_groups)
    for start in range(0, len(group_ids), _ENTRY_BATCH_SIZE):
        batch = slice(start, start + _ENTRY_BATCH_SIZE)
        sums += np.bincount(group_ids[batch], values[value_idx[batch]], num_groups)
    return sums


class Features:
    """A fixed n-gram vocabulary and the featurizer that extracts n-grams from text."""

    def __init__(self, featurizer: Featurizer, hashes: np.ndarray) -> None:
        self.featurizer, self.hashes = featurizer, hashes

    @classmethod
    def common_in(
        cls, texts: pa.Array, featurizer: Featurizer, min_doc_freq: int
    ) -> "Features":
        """Build a vocabulary of the n-grams that occur in at least ``min_doc_freq`` texts."""
        # Count one hash range at a time to avoid holding a second copy of all the hashes in memory.
        hash_ranges = [[np.empty(0, np.uint64)] for _ in range(16)]
        for batch in _parts(texts):
            rows, hashes = featurizer(texts[batch])
            deduped_hashes = np.sort(hashes[_deduplicate_per_text(rows, hashes)[0]])
            for chunks, chunk in zip(
                hash_ranges,
                np.split(
                    deduped_hashes, np.searchsorted(deduped_hashes >> 60, range(1, 16))
                ),
            ):
                chunks.append(chunk)
        doc_freqs = (
            np.unique(np.concatenate(chunks), return_counts=True)
            for chunks in hash_ranges
        )
        return cls(
            featurizer,
            np.concatenate(
                [hashes[counts >= min_doc_freq] for hashes, counts in doc_freqs]
            ),
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def __getstate__(self) -> dict:
        return {"featurizer": self.featurizer, "hashes": self.hashes}

    def indicators(self, texts: pa.Array) -> IndicatorMatrix:
        rows, features = array("i"), array("i")
        for batch in _parts(texts):
            batch_rows, hashes = self.featurizer(texts[batch])
            feature_idx = self._index.get_indexer(hashes)
            pairs = np.sort((batch_rows << 32 | feature_idx)[feature_idx >= 0])
            pairs = pairs[np.diff(pairs, prepend=-1) != 0]
            rows.frombytes(((pairs >> 32) + batch.start).astype(np.intc).tobytes())
            features.frombytes((pairs & 0xFFFFFFFF).astype(np.intc).tobytes())
        return IndicatorMatrix(
            np.asarray(rows), np.asarray(features), len(texts), len(self.hashes)
        )


def _parts(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), 1 << 18)


@dataclass(frozen=True)
class LinearModel:
    """Scores a text by applying the logistic function to the sum of its n-gram weights and a bias."""

    features: Features
    weights: np.ndarray
    bias: float

    @classmethod
    def of_nonzero(
        cls, features: Features, weights: np.ndarray, bias: float
    ) -> "LinearModel":
        is_nonzero = weights != 0
        return cls(
            Features(features.featurizer, features.hashes[is_nonzero]),
            weights[is_nonzero],
            bias,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = [
            self.features.indicators(texts[batch]).times(self.weights)
            for batch in _parts(texts)
        ]
        return logistic(np.concatenate([np.empty(0), *sums]) + self.bias)


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
