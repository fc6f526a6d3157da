"""Find and remove long repeated passages in a corpus using a sharded run-length index.

A *window* is a substring of the minimum repeat length, and its *anchor* is its minimizer: the substring with the
smallest hash. Identical windows have identical anchors, so the corpus can be partitioned by anchor without losing
matches. Consecutive windows that share an anchor form a *chunk*, identified by the digest in the ``piece`` column.
Each shard builds a ``RunIndex`` over its chunks, streams their matching statistics and marks the long matches.

Three optimizations keep shards small. Anchors that occur only once are filtered out. Identical chunks are counted
before the shuffle and indexed at most twice. Chunks whose anchor would overflow a shard are repartitioned using longer
anchors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.parsing import with_columns_evaluated_once
from tillhouse.llm.arrays import (
    as_bytes,
    slice_by_size,
    split_batches,
    align_batches_to_groups,
)
from tillhouse.llm.run_index import MAX_SYMBOLS, RunIndex
from tillhouse.llm.tables import (
    as_row_struct,
    content_key,
    read_documents,
    releasing_shuffles,
)
from tillhouse.operators.joins import LookupTable, lookup
from tillhouse.sources.scratch import materialize, scratch_made

MIN_LENGTH = 400
SHARD_BYTES = 1_000_000
# Shorter repeats still count as passages if they exceed 50 words. The byte threshold assumes four bytes per word.
PASSAGE_WORDS = 51
PASSAGE_BYTES = 200

_POSITIONS = 1 << 20
_BLOCK = 1 << 16
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = "array<struct<start: long, end: long>>"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TextChunker:
    """Splits texts into chunks by anchor. ``choices`` is the number of candidate anchors per window."""

    length: int
    choices: int

    def cut(self, batches: Batches) -> Batches:
        """Yield each chunk's ``key``, ``offset``, ``size``, ``anchor`` and anchor occurrence count (``places``)."""
        size = _BLOCK + self.length
        powers, inverses = (
            np.cumprod(np.full(size, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        for batch in split_batches(batches, "data"):
            data, offsets = as_bytes(batch["data"])
            blocks = []
            for block_start in range(0, len(data) - self.length + 1, _BLOCK):
                block = data[block_start : block_start + size - 1]
                change_points, anchors = self._anchors(block, powers, inverses)
                blocks.append(
                    self._within_texts(change_points + block_start, anchors, offsets)
                )
            if blocks:
                chunks = {
                    name: np.concatenate([block[name] for block in blocks])
                    for name in blocks[0]
                }
                rows = chunks.pop("row")
                starts = offsets[rows] + chunks["offset"]
                needs_search = ~_within_spans(
                    starts, starts + chunks["size"], batch["known"], offsets
                )
                yield pa.record_batch(
                    {"key": batch["key"].take(rows), **chunks, "is_open": needs_search}
                )

    def _anchors(
        self, block: np.ndarray, powers: np.ndarray, inverses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group windows by anchor position. Return the group boundaries, including the end, and each anchor hash."""
        width = self.length - self.choices + 1
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
            : len(prefix_sums) - width
        ]
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)
        minima = hashes & ~np.uint64(_POSITIONS - 1) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        change_points = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        return change_points, hashes[
            minima[change_points[:-1]] & (_POSITIONS - 1)
        ].view(np.int64)

    def _within_texts(
        self, change_points: np.ndarray, anchors: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Drop windows that cross a text boundary and group the rest into chunks."""
        edges = np.concatenate(
            [offsets, np.maximum(offsets[1:] - self.length + 1, offsets[:-1])]
        )
        bounds = np.union1d(
            change_points,
            edges[(edges > change_points[0]) & (edges < change_points[-1])],
        )
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_bounds = bounds[:-1] + self.length <= offsets[rows + 1]
        rows = rows[in_bounds]
        starts = bounds[:-1][in_bounds]
        ends = bounds[1:][in_bounds] + self.length - 1
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        # In periodic text the same anchor recurs every few bytes, so merge its occurrences into chunks of bounded size.
        group_keys = np.stack([rows, anchors, (starts - offsets[rows]) // self.choices])
        group_bounds = (
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1).any(axis=0))
            if len(rows)
            else np.zeros(1, int)
        )
        group_starts = group_bounds[:-1]
        return {
            "row": rows[group_starts],
            "offset": (starts - offsets[rows])[group_starts],
            "size": ends[group_bounds[1:] - 1] - starts[group_starts],
            "anchor": anchors[group_starts],
            "places": np.diff(group_bounds),
        }


def _within_spans(
    range_starts: np.ndarray,
    range_ends: np.ndarray,
    spans: pa.Array,
    offsets: np.ndarray,
) -> np.ndarray:
    """Check whether each range in the concatenated texts is contained in one of its text's sorted ``spans``."""
    base_offsets = np.repeat(offsets[:-1], pc.list_value_length(spans).to_numpy())
    flat_spans = spans.flatten()
    starts, ends = (
        np.concatenate([[0], base_offsets + flat_spans.field(name).to_numpy()])
        for name in ("start", "end")
    )
    return range_ends <= ends[np.searchsorted(starts, range_starts, "right") - 1]


def _extract_chunks(batches: Batches) -> Batches:
    """Yield the bytes and content digest of each chunk listed in a text's ``wanted`` column."""
    for batch in split_batches(batches, "data"):
        (data, offsets), requested = as_bytes(batch["data"]), batch["wanted"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["wanted"]).to_numpy()
        )
        starts, sizes = (
            offsets[rows] + requested.field("offset").to_numpy(),
            requested.field("size").to_pylist(),
        )
        contents = [
            data[start : start + size].tobytes()
            for start, size in zip(starts.tolist(), sizes)
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in ("key", "origin")},
                **{name: requested.field(name) for name in ("offset", "anchor")},
                "piece": pa.array(
                    [blake2b(content, digest_size=16).digest() for content in contents],
                    pa.binary(),
                ),
                "data": pa.array(contents, pa.binary()),
            }
        )


def _window_states(
    index: RunIndex, first_origins: pa.Array, copies: np.ndarray, length: int
) -> np.ndarray:
    """Classify the window at each byte as unique (0), a repeat's first occurrence (1) or a later occurrence (2).

    ``first_origins`` holds each indexed chunk's first location in the corpus, and ``copies`` its occurrence count.
    """
    text_ids = np.column_stack(
        [first_origins.field(name).to_numpy() for name in ("id", "text")]
    )
    sizes = np.diff(index.offsets)
    base_positions = (
        np.unique(text_ids, axis=0, return_inverse=True)[1].ravel() << 40
    ) + first_origins.field("offset").to_numpy()
    local_offsets = np.arange(index.offsets[-1]) - np.repeat(index.offsets[:-1], sizes)
    positions = np.repeat(base_positions, sizes) + local_offsets
    has_window = local_offsets + length <= np.repeat(sizes, sizes)
    classes = index.match_classes(length)
    occurrences = np.bincount(classes, np.repeat(copies, sizes) * has_window)
    earliest = np.full(len(occurrences), np.iinfo(np.int64).max)
    np.minimum.at(earliest, classes, positions)
    return (occurrences[classes] > 1).astype(np.int8) + (positions > earliest[classes])


def _make_match_marker(
    length: int, shard_bytes: int, track_first: bool = False
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that indexes distinct chunks, sorted by anchor, and marks their long matches."""

    def mark_shard(shard: pa.RecordBatch) -> pa.RecordBatch:
        # Cap at two copies, since any more would produce the same matches.
        (data, offsets), copies = as_bytes(shard["data"]), np.minimum(
            shard["copies"].to_numpy(), 2
        )
        if track_first:
            states = _window_states(
                RunIndex(data, offsets), shard["first"], copies, length
            )
        else:
            lengths = RunIndex(data, offsets, copies).matching_statistics(
                np.arange(len(shard))
            )
            states = (lengths >= length).view(np.int8)
        bounds = np.flatnonzero(np.diff(states, prepend=np.int8(0), append=np.int8(0)))
        is_match = states[bounds[:-1]] > 0
        starts = bounds[:-1][is_match]
        stops = bounds[1:][is_match]
        rows = np.searchsorted(offsets, starts, "right") - 1
        spans = {
            "start": starts - offsets[rows],
            "end": stops + length - 1 - offsets[rows],
        }
        return pa.record_batch(
            {"piece": shard["piece"].take(rows), **spans, "is_echo": states[starts] > 1}
        )

    def mark_partition(batches: Batches) -> Batches:
        for batch, offsets in align_batches_to_groups(batches, ["anchor"]):
            # Fill shards to a third of their limit so the index fits in the CPU cache.
            for anchor_slice in slice_by_size(
                np.add.reduceat(batch["symbols"].to_numpy(), offsets[:-1]),
                shard_bytes // 3,
            ):
                yield mark_shard(
                    batch[offsets[anchor_slice.start] : offsets[anchor_slice.stop]]
                )

    return mark_partition


def _with_spans(df: DataFrame, found: LookupTable | None, **aliases: str) -> DataFrame:
    """Join span columns from ``found`` on ``key`` under the given aliases. Unmatched rows get empty arrays."""
    empty_spans = array().cast(_SPANS_TYPE)
    if found is None:
        return df.withColumns(dict.fromkeys(aliases, empty_spans))
    joined = found.attach(
        df, {name: col(source) for name, source in aliases.items()}, sparse=True
    )
    return joined.withColumns({name: coalesce(name, empty_spans) for name in aliases})


def _find_shared_chunks(
    texts: DataFrame, chunker: TextChunker, known: LookupTable | None
) -> DataFrame:
    """Materialize chunks whose anchor occurs more than once, at least once in a chunk not covered by ``known`` spans.

    Only texts that contain such a chunk are joined to their chunk list.
    """
    schema = (
        "key binary, offset long, size long, anchor long, places long, is_open boolean"
    )
    occurrences = col("places")
    annotated = _with_spans(texts.select("key", "data"), known, known="spans")
    with scratch_made() as scratch_folders:
        chunk_metadata = materialize(annotated.mapInArrow(chunker.cut, schema))
        anchors = chunk_metadata.groupBy("anchor").agg(
            F.sum(occurrences).alias("places"), F.max("is_open").alias("is_open")
        )
        shared = LookupTable(
            anchors.filter((occurrences > 1) & col("is_open")), ["anchor"], occurrences
        ).holding(chunk_metadata)
        chunk_lists = shared.groupBy("key").agg(
            collect_set(struct("offset", "size", "anchor")).alias("wanted"),
            count("*").alias("all"),
        )
        chunk_lists = LookupTable(chunk_lists, ["key"], col("all") / F.size("wanted"))
        candidates = chunk_lists.attach(
            texts.select("key", "origin", "data"), sparse=True
        ).filter(col("all").isNotNull())
    schema = f"key binary, origin {dict(texts.dtypes)['origin']}, offset long, anchor long, piece binary, data binary"
    origin = col("origin").withField("offset", col("origin.offset") + col("offset"))
    chunks = materialize(
        candidates.mapInArrow(_extract_chunks, schema).withColumn("origin", origin)
    )
    for folder in scratch_folders:
        folder.remove()
    return chunks


def _find_matches(
    texts: DataFrame,
    chunker: TextChunker,
    shard_bytes: int,
    track_first: bool,
    known: LookupTable | None = None,
) -> DataFrame:
    """Return the ranges (``start``, ``end``) covered by repeated windows for each ``key``. Ranges may overlap.

    With ``track_first``, ``is_echo`` flags ranges whose windows all occurred earlier, ordered by ``origin``.
    """
    chunks = _find_shared_chunks(texts, chunker, known)
    chunk_counts = chunks.groupBy("anchor", "piece").agg(
        count("*").alias("copies"),
        first("data").alias("data"),
        F.min("origin").alias("first"),
    )
    indexed_copies = least("copies", lit(2))
    distinct_chunks = materialize(
        chunk_counts.withColumn("symbols", (F.length("data") + 1) * indexed_copies)
    )
    load = col("load")
    oversized_anchors = (
        distinct_chunks.groupBy("anchor")
        .agg(F.sum("symbols").alias("load"))
        .filter(load > shard_bytes)
    )
    oversized_lookup = LookupTable(
        oversized_anchors, ["anchor"], load, anchors=count("*")
    )
    with_load = oversized_lookup.attach(distinct_chunks)

    shards = (
        with_load.filter(load.isNull())
        .select(distinct_chunks.columns)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    mark_partition = _make_match_marker(chunker.length, shard_bytes, track_first)
    matches = shards.mapInArrow(
        mark_partition, "piece binary, start long, end long, is_echo boolean"
    )
    # Recursion ends by choices=1: the anchor is the whole window, so its chunks are equal and cannot overflow a shard.
    if oversized_lookup.measured["anchors"]:
        copies = explode(array_repeat("data", indexed_copies.cast("int"))).alias("data")
        text_columns = col("piece").alias("key"), col("first").alias("origin"), copies
        overflow = materialize(with_load.filter(load.isNotNull()).select(*text_columns))
        overflow_matches = _find_matches(
            overflow,
            replace(chunker, choices=max(chunker.choices // 8, 1)),
            shard_bytes,
            track_first,
        )
        matches = matches.unionByName(
            overflow_matches.withColumnRenamed("key", "piece")
        )

    # Copy counts identify the hot keys when spans are joined back to each occurrence of a chunk.
    duplicate_chunks = distinct_chunks.filter(col("copies") > 1).select(
        "piece", "copies", "first"
    )
    combined = matches.select(
        "piece", struct("start", "end", "is_echo").alias("span")
    ).unionByName(duplicate_chunks, True)
    spans = combined.groupBy("piece").agg(
        collect_set("span").alias("spans"),
        *(F.max(name).alias(name) for name in ("copies", "first")),
    )
    joined = lookup(
        chunks.drop("anchor", "data"), spans, ["piece"], weight=col("copies")
    )
    absolute_bounds = (
        (col("offset") + col(name)).alias(name) for name in ("start", "end")
    )
    is_later_occurrence = col("is_echo") | (col("origin") > col("first")).eqNullSafe(
        True
    )
    return joined.select("key", "offset", "origin", "first", inline("spans")).select(
        "key", *absolute_bounds, is_later_occurrence.alias("is_echo")
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges per ``key`` by sorting starts and ends separately and splitting at gaps."""
    grouped = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("found"), count("*").alias("all")
    )
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: start > coalesce(get(ends, i - 1), lit(-1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
    )
    return grouped.withColumns(
        {"starts": sort_array("found.start"), "ends": sort_array("found.end")}
    ).select(
        "key",
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
        (col("all") / F.size("found")).alias("rows"),
    )


def _with_content_key(documents: DataFrame) -> DataFrame:
    return documents.select(
        content_key(col("doc_id"), col("text")).alias("key"), as_row_struct(documents)
    )


def _text_bytes() -> Column:
    return make_valid_utf8(coalesce("row.text", lit(""))).cast("binary").alias("data")


def _find_repeated_spans(
    documents: DataFrame,
    length: int,
    shard_bytes: int,
    keep_first: bool = False,
    known: LookupTable | None = None,
) -> LookupTable:
    """Find the ``spans`` covered by repeated windows. Spans ``known`` from longer windows are not searched again."""
    if not 2 <= length <= min(shard_bytes // 4, _BLOCK) or shard_bytes >= MAX_SYMBOLS:
        raise ValueError(
            f"min_length must be from 2 to a quarter of shard_bytes, and that below {MAX_SYMBOLS}"
        )
    origin = struct(
        coalesce(col("row.doc_id").try_cast("long"), lit((1 << 63) - 1)).alias("id"),
        xxhash64("key").alias("text"),
        lit(0).cast("long").alias("offset"),
    )
    texts = _with_content_key(documents).select(
        "key", origin.alias("origin"), _text_bytes()
    )
    with releasing_shuffles(documents.sparkSession):
        matches = _find_matches(
            texts,
            TextChunker(length, length - length // 4),
            shard_bytes,
            keep_first,
            known,
        )
        matches = (matches.filter("is_echo") if keep_first else matches).drop("is_echo")
        if known is None:
            return LookupTable(_merge_spans(matches), ["key"], col("rows"))
        spans = _merge_spans(
            matches.unionByName(known.rows.select("key", inline("spans")))
        )
        joined = spans.join(
            known.rows.toDF("key", "known_spans", "known_rows").hint("merge"),
            "key",
            "left",
        )
        return LookupTable(joined, ["key"], greatest("rows", "known_rows"))


def _annotate_documents(
    documents: DataFrame, found: LookupTable, **aliases: str
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its text bytes (``data``) and matched spans."""
    return _with_spans(_with_content_key(documents), found, **aliases).select(
        "*", _text_bytes()
    )


def _data_if_has_spans(spans_column: str) -> Column:
    """Return ``data`` for documents with spans and empty bytes otherwise, to avoid sending unused text to Python."""
    return when(F.size(spans_column) > 0, col("data")).otherwise(lit(b""))


def _apply_outside_spans(combine: Callable[[list[bytes]], bytes]) -> Column:
    """Apply ``combine`` to the segments of ``data`` outside ``spans``. Rows without spans keep their ``data``."""

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for text, spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            starts, ends = [0, *(span["end"] for span in spans)], [
                *(span["start"] for span in spans),
                len(text),
            ]
            results.append(
                combine([text[start:end] for start, end in zip(starts, ends)])
                if spans
                else None
            )
        return pa.array(results, pa.binary())

    return coalesce(
        arrow_udf(remove_spans, "binary")(_data_if_has_spans("spans"), "spans"), "data"
    )


def _filter_passages(df: DataFrame, spans_column: str, min_words: int) -> DataFrame:
    """Keep only spans with at least ``min_words`` words or ``MIN_LENGTH`` bytes."""

    def count_words(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        counts = [
            [
                len(text[span["start"] : span["end"]].split(None, min_words))
                for span in spans
            ]
            for text, spans in pairs
        ]
        return pa.array(counts, pa.list_(pa.int32()))

    def is_passage(span: Column, i: Column) -> Column:
        return (col("words")[i] >= min_words) | (span.end - span.start >= MIN_LENGTH)

    with_counts = df.withColumn(
        "words",
        arrow_udf(count_words, "array<int>")(
            _data_if_has_spans(spans_column), spans_column
        ),
    )
    return with_counts.withColumn(
        spans_column, F.filter(spans_column, is_passage)
    ).drop("words")


def _size() -> Column:
    return F.length("data").cast("long").alias("n_bytes")


def find_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Mark every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are marked, including overlapping ones and those within a single document. Matches never cross
    document boundaries. With ``keep_first``, only occurrences after the first are marked, ordered by id (nulls last)
    and then position.

    Returns one row per input row (none for empty input) with ``doc_id``, ``n_bytes``, the maximal ``spans`` as
    half-open byte ranges, and the remaining bytes in ``kept``. Null text is treated as empty, and texts are never
    truncated. Duplicate rows match each other, with neither counting as earlier. Ids may be null or non-unique, and
    other columns are ignored. ``shard_bytes`` limits the size of each index and does not affect the result.
    """
    texts = documents.select("doc_id", "text")
    annotated = _annotate_documents(
        texts,
        _find_repeated_spans(texts, min_length, shard_bytes, keep_first),
        spans="spans",
    )
    return annotated.select(
        "row.doc_id", _size(), "spans", _apply_outside_spans(b"".join).alias("kept")
    )


def find_repeats_and_passages(
    documents: DataFrame, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Like ``find_repeats``, but add a ``passages`` column with both long repeats and shorter ones over 50 words."""
    texts = documents.select("doc_id", "text")
    span_lookup = _find_repeated_spans(
        texts,
        PASSAGE_BYTES,
        shard_bytes,
        known=_find_repeated_spans(texts, MIN_LENGTH, shard_bytes),
    )
    annotated = _annotate_documents(
        texts, span_lookup, spans="known_spans", passages="spans"
    )
    return _filter_passages(annotated, "passages", PASSAGE_WORDS).select(
        "row.doc_id",
        _size(),
        "spans",
        _apply_outside_spans(b"".join).alias("kept"),
        "passages",
    )


def remove_repeats(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    *,
    keep_first: bool = False,
    min_words: int = 0,
) -> DataFrame:
    """Remove the spans marked by ``find_repeats`` from each document, preserving the input columns.

    Spans shorter than ``MIN_LENGTH`` bytes are removed only if they have at least ``min_words`` words, which preserves
    common phrases. Partially marked characters are removed entirely, and documents left empty are dropped. Documents
    without repeats, including null and empty ones, are unchanged. For the rest, ``n_chars`` is updated if present.
    """

    def join_valid_utf8(segments: list[bytes]) -> bytes:
        return "".join(segment.decode(errors="ignore") for segment in segments).encode()

    is_modified = col("touched")
    cleaned_text = col("kept")
    annotated = _annotate_documents(
        documents,
        _find_repeated_spans(documents, min_length, shard_bytes, keep_first),
        spans="spans",
    )
    annotated = (
        _filter_passages(annotated, "spans", min_words) if min_words else annotated
    )
    result_columns = {
        "touched": F.size("spans") > 0,
        "kept": _apply_outside_spans(join_valid_utf8).cast("string"),
    }
    row = col("row").withField("text", cleaned_text)
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length(cleaned_text).cast(documents.schema["n_chars"].dataType)
        )
    retained = with_columns_evaluated_once(annotated, result_columns).filter(
        ~is_modified | (cleaned_text != "")
    )
    return retained.select(
        when(is_modified, row).otherwise(col("row")).alias("row")
    ).select("row.*")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repetition statistics for each document, with a digest of its text after removing long repeats."""
    passage_bytes = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return find_repeats_and_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.alias("n_repeated_bytes"),
        F.size("passages").cast("long").alias("n_repeated_passages"),
    )
