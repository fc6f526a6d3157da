"""Per-shard text index: a run-length Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

Based on the r-index of Gagie, Navarro and Prezza (2018), with matching statistics streamed as in Boucher et al. (2021).
The built index uses one bit per byte plus one entry per run, and repetitive text has few runs.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import sliding_uint64

_BITS = 21
MAX_SYMBOLS = 1 << _BITS

_LATER_BITS = ~np.uint64(1) << np.arange(64, dtype=np.uint64)
_END, _SEPARATOR, _FIRST_LETTER = 0, 1, 2


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. The last symbol must be the only zero."""
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"a shard holds at most {MAX_SYMBOLS} symbols, not {len(symbols)}"
        )
    keys = sliding_uint64(symbols)[:-1].byteswap()
    order = np.argsort(keys)
    keys = keys[order]
    rows = np.arange(len(order))
    rank = np.empty(len(order), np.int32)
    depth = 8
    suffixes = order
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(rows * is_boundary[:-1])
        rank[suffixes] = groups
        tied = ~(is_boundary[:-1] & is_boundary[1:])
        if not tied.any():
            return order
        rows, suffixes = rows[tied], suffixes[tied]
        # Pack both ranks and the suffix position into one integer, since sort is much faster than argsort.
        keys = (groups[tied] << _BITS | rank[suffixes + depth]) << _BITS | suffixes
        keys.sort()
        suffixes = keys & (MAX_SYMBOLS - 1)
        order[rows] = suffixes
        keys >>= _BITS
        depth *= 2


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length for each pair of distinct positions."""
    words = sliding_uint64(symbols)
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    while len(pending):
        difference = words[left] ^ words[right]
        lengths[pending] += np.bitwise_count(~difference & (difference - 1)) >> 3
        equal = difference == 0
        pending = pending[equal]
        left = left[equal] + 8
        right = right[equal] + 8
    return lengths


class RunIndex:
    """An index over concatenated UTF-8 texts, delimited by ``offsets``, with occurrence counts in ``copies``.

    Extra copies lengthen existing runs without adding new ones. Their suffixes directly follow the original's in the
    suffix array, so they need no sorting.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray | int = 1
    ) -> None:
        symbols = np.append(
            np.insert(data + _FIRST_LETTER, offsets[1:], _SEPARATOR), np.uint8(_END)
        )
        order = suffix_array(symbols).astype(np.int32)
        copies = np.broadcast_to(copies, len(offsets) - 1)
        # Separators sort right after the end sentinel, and each is the entry point for traversing the preceding text.
        by_separator = np.searchsorted(
            offsets[1:] + np.arange(len(copies)), order[1 : len(offsets)]
        )
        self.entries = (1 + np.cumsum(copies[by_separator]) - copies[by_separator])[
            np.argsort(by_separator)
        ]
        rows_per_suffix = np.repeat(
            np.append(copies, 1).astype(np.uint8), np.append(np.diff(offsets) + 1, 1)
        )
        order = np.repeat(order, rows_per_suffix.take(order))
        bwt = symbols[order - 1]
        self.offsets = offsets
        is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
        first_rows = np.flatnonzero(is_run_start)
        last_rows = np.append(first_rows[1:], len(order)) - 1
        first_samples = order[first_rows]
        last_samples = order[last_rows]

        # LF-mapping (one step back in the text) shifts each run as a block to its position in symbol order.
        by_symbol = np.argsort(bwt[first_rows], kind="stable")
        sizes = (last_rows - first_rows + 1)[by_symbol]
        shifts, lcp_above, lcp_below = np.zeros((3, len(sizes)), np.int32)
        shifts[by_symbol] = np.cumsum(sizes) - sizes - first_rows[by_symbol]

        # LF-mapping changes a suffix's neighbour only at run boundaries, so compute those LCPs from the samples.
        upper, lower = (
            np.stack([last_samples[by_symbol[:-1]], first_samples[by_symbol[1:]]]) - 1
        ) % len(symbols)
        lcp_above[by_symbol[1:]] = lcp_below[by_symbol[:-1]] = _common_prefix_lengths(
            symbols, upper, lower
        )
        self.runs = np.stack(
            [first_rows, last_rows, shifts, lcp_above, lcp_below],
            axis=1,
            dtype=np.int32,
        )

        # Store run starts as a bit vector, so finding a row's run is a rank query (popcount).
        self._heads = np.packbits(
            np.pad(is_run_start, (0, -len(is_run_start) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_through = (
            np.cumsum(np.bitwise_count(self._heads), dtype=np.int64) - 1
        )

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        return self._runs_through[word_indices] - np.bitwise_count(
            self._heads[word_indices] & _LATER_BITS[rows & 63]
        )

    def _stream(
        self, text_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the texts backwards in lockstep, tracking each suffix's LCP with the suffixes above and below it.

        Yields the step number and, for each text still active, the byte position, its BWT row and both LCP lengths.
        """
        sizes = np.diff(self.offsets)
        text_ids = text_ids[np.argsort(-sizes[text_ids])]
        rows = self.entries[text_ids]
        ends = self.offsets[text_ids + 1]
        lcp_above, lcp_below = np.zeros((2, len(text_ids)), np.int32)
        steps = np.arange(1, sizes[text_ids].max(initial=0) + 1)
        for step, n_active in zip(
            steps, np.searchsorted(-sizes[text_ids], -steps, "right")
        ):
            rows = rows[:n_active]
            first, last, shift, boundary_lcp_above, boundary_lcp_below = self.runs.take(
                self._run_of(rows), axis=0
            ).T
            lcp_above = np.where(
                rows == first, boundary_lcp_above, lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows == last, boundary_lcp_below, lcp_below[:n_active] + 1
            )
            rows = rows + shift
            yield step, ends[:n_active] - step, rows, lcp_above, lcp_below

    def matching_statistics(self, text_ids: np.ndarray) -> np.ndarray:
        """Return, for each byte of the selected texts, the length of the longest substring starting there that also
        occurs elsewhere in the index. Matches never cross text boundaries, and bytes of unselected texts get 0.
        """
        lengths = np.zeros(self.offsets[-1], np.int32)
        for step, positions, _, lcp_above, lcp_below in self._stream(text_ids):
            lengths[positions] = np.minimum(np.maximum(lcp_above, lcp_below), step)
        return lengths

    def match_classes(self, length: int) -> np.ndarray:
        """Return a class id per byte, equal for two bytes if and only if the same ``length``-byte string starts at both.

        The index must hold exactly one copy of each text.
        """
        row_by_position = np.zeros(self.offsets[-1], np.int64)
        is_class_start = np.ones(self.runs[-1, 1] + 1, bool)
        for step, positions, rows, lcp_above, _ in self._stream(
            np.arange(len(self.entries))
        ):
            row_by_position[positions], is_class_start[rows] = (
                rows,
                np.minimum(lcp_above, step) < length,
            )
        return np.cumsum(is_class_start)[row_by_position]
