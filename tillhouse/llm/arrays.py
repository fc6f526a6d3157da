"""Helpers for the Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, end to end, and the offsets between its values."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of lists as rows of ``width`` values, padded with zeros."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def slice_by_size(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most ``budget``. A larger item comes alone."""
    totals = np.concatenate([[0], np.cumsum(sizes)])
    low = 0
    while low < len(sizes):
        high = max(
            int(np.searchsorted(totals, totals[low] + budget, "right")) - 1, low + 1
        )
        yield slice(low, high)
        low = high


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of one column, which keeps a task's working memory small."""
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch[column]).to_numpy()):
            yield batch[rows]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup batches that are sorted by non-null ``keys`` so that no group spans two, and give the groups' offsets."""
    unfinished = None
    for batch in batches:
        if unfinished is not None:
            batch = pa.concat_batches([unfinished, batch])
        changed = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        offsets = np.flatnonzero(np.concatenate([[True], np.any(changed, axis=0)]))
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        unfinished = batch[offsets[-1] :]
    if unfinished is not None and len(unfinished):
        yield unfinished, np.array([0, len(unfinished)])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, and the one past the end, the eight bytes from there on as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, by the output function of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
