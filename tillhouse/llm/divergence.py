"""Audit how each source's term distribution diverges from the other sources in the same language.

A *group* is a (language, source) pair. Its smoothed share (relative frequency) of each term is an integer in parts per
billion, and the divergence of share p from share q is the chi-square term (p - q)^2 // q, so all results are exact.

Comparing all groups over all terms forms a group x group x term cube, which is block-partitioned along all three axes.
Each task handles one cell: it receives replicas of the cell's two sparse slices and sums over its terms. The partial
sums are then aggregated along the term axis, so no task has to hold a full vocabulary or all sources at any scale.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import as_bytes, split_batches
from tillhouse.llm.tables import read_documents, releasing_shuffles, sanitized_text
from tillhouse.operators.joins import LookupTable
from tillhouse.sources.scratch import materialize

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_CELL_KEYS = ["lang", "low_block", "high_block", "term_block"]
_MAX_BUFFERED_COUNTS = 1_000_000

Batches = Iterator[pa.RecordBatch]

# Equivalent DuckDB query, using a dense group x term table.
SOURCE_DIVERGENCES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
    FROM documents
), members AS (
    SELECT DISTINCT lang, source FROM texts
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= {MIN_DOCUMENTS}
), counts AS (
    SELECT lang, source, term, in_lang, count(document) AS in_group
    FROM members JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, in_group,
        1 + {SCALE}::HUGEINT * (in_group + 1) // sum(in_group + 1) OVER own AS p,
        1 + {SCALE}::HUGEINT * (in_lang + 1) // sum(in_lang + 1) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), summands AS (
    SELECT lang, one.source, 'pair' AS part, other.source AS item, 0 AS summand
    FROM members AS one JOIN members AS other USING (lang)
    WHERE one.source <> other.source
    UNION ALL
    SELECT lang, one.source, 'pair', other.source, (one.p - other.p) * (one.p - other.p) // other.p
    FROM shares AS one JOIN shares AS other USING (lang, term)
    WHERE one.source <> other.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE in_group > 0 AND p > q
), divergences AS (
    SELECT lang, source, part, item, sum(summand)::BIGINT AS value FROM summands GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM divergences
QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""


def _build_term_byte_map() -> np.ndarray:
    """Build a byte lookup table that lowercases ASCII letters, keeps non-ASCII bytes and maps delimiters to 0."""
    lowercased = np.frombuffer(
        bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()), np.uint8
    )
    return lowercased * (
        (lowercased >= 0x80) | np.isin(lowercased, list(ascii_lowercase.encode()))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into terms, returning the terms and the row index of each."""
    data, offsets = as_bytes(texts)
    normalized = np.insert(_build_term_byte_map().take(data), offsets[1:], 0)
    starts, ends = (
        np.flatnonzero(np.diff(normalized > 0, prepend=False)).reshape(-1, 2).T
    )
    term_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    term_bytes = normalized[normalized > 0]
    terms = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(term_offsets), pa.py_buffer(term_bytes)
    )
    return terms, np.repeat(
        np.arange(len(texts)),
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
    )


def _count_batch_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the occurrence count and document frequency of each term per group."""
    batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
    lang, source = (
        batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
    )
    terms, rows = _tokenize(batch["text"])
    terms = terms.dictionary_encode()
    term_doc_keys, occurrences = np.unique(
        terms.indices.to_numpy().astype(np.int64) << 32 | rows, return_counts=True
    )
    term_ids, rows = term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF
    run_starts = np.flatnonzero(
        np.diff(np.stack([term_ids, lang[rows], source[rows]]), prepend=-1).any(axis=0)
    )
    counts = {
        "term": terms.dictionary.take(term_ids[run_starts]).cast(pa.string()),
        "occurrences": np.add.reduceat(occurrences, run_starts),
        "documents": np.diff(run_starts, append=len(term_doc_keys)),
    }
    return pa.record_batch(
        {name: batch[name].take(rows[run_starts]) for name in _GROUP_KEYS} | counts
    )


def _count_partition_terms(batches: Batches) -> Batches:
    def merge_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(counts).group_by(
            [*_GROUP_KEYS, "term"], use_threads=False
        )
        return groups.aggregate(
            [("occurrences", "sum"), ("documents", "sum")]
        ).to_batches(10_000)

    pending = []
    for batch in split_batches(batches, "text"):
        pending.append(_count_batch_terms(batch))
        if sum(map(len, pending)) >= _MAX_BUFFERED_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def term_counts(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-group ``count`` and ``lang_count`` of terms in at least ``min_documents`` documents of a language.

    ``is_first`` flags one row per language and term. Counts are pre-aggregated before the shuffle, so even the most
    frequent term contributes only about one row per source and task.
    """
    schema = "lang string, source string, term string, occurrences_sum long, documents_sum long"
    partial_counts = texts.mapInArrow(_count_partition_terms, schema).repartition(
        "lang", "term"
    )
    counts = partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        F.sum("occurrences_sum").alias("count"),
        F.sum("documents_sum").alias("documents"),
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "lang_count": F.sum("count").over(term_window),
        "documents": F.sum("documents").over(term_window),
        "is_first": col("source") == F.min("source").over(term_window),
    }
    return (
        counts.withColumns(totals)
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )


def _build_group_lookup(texts: DataFrame, counts: DataFrame) -> LookupTable:
    """Build a lookup of each group's ``member`` index within its language and the totals used to compute shares.

    Groups without terms are included.
    """
    combined = counts.unionByName(texts.select(_GROUP_KEYS), allowMissingColumns=True)
    sizes = combined.groupBy(_GROUP_KEYS).agg(
        coalesce(F.sum("count"), lit(0)).alias("total"),
        count_if("is_first").alias("vocabulary"),
    )
    lang_window = Window.partitionBy("lang")
    lang_stats = {
        "lang_total": F.sum("total").over(lang_window),
        "vocabulary": F.sum("vocabulary").over(lang_window),
        "members": F.count("*").over(lang_window),
        "member": row_number().over(lang_window.orderBy("source")) - 1,
    }
    return LookupTable(
        sizes.withColumns(lang_stats), _GROUP_KEYS, least("total", "vocabulary")
    )


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def smoothed_share(count: Column, total: Column, vocab_size: Column) -> Column:
    """Compute 1 + floor(``SCALE`` * (count + 1) / (total + vocab_size)), using decimals if a long would overflow."""
    divisor = greatest(total + vocab_size, lit(1))
    long_share, decimal_share = (
        _integer_divide((count + 1).cast(dtype) * SCALE, divisor)
        for dtype in ("long", "decimal(20,0)")
    )
    return 1 + when(count < (1 << 63) // SCALE - 1, long_share).otherwise(decimal_share)


def _cell_divergences(cell: pa.Table) -> pa.Table:
    """Compute divergences in both directions between the groups of two blocks, over one term block.

    Each group has one metadata row with its name and its smoothed share for an unseen term. A term absent from both
    groups contributes the divergence of those two shares. The first term block therefore adds a baseline that treats
    the whole vocabulary as unseen, and every block adds the correction for its own terms.
    """
    group_rows = cell.filter(cell["term"].is_null()).sort_by("member")
    term_rows = cell.filter(cell["term"].is_valid())
    members, blocks, unseen = (
        group_rows[name].to_numpy() for name in ("member", "block", "share")
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(unseen[:, None], len(terms.dictionary), axis=1)
    shares[
        np.searchsorted(members, term_rows["member"].to_numpy()),
        terms.indices.to_numpy(),
    ] = term_rows["share"].to_numpy()

    [metadata] = group_rows.slice(0, 1).to_pylist()
    unseen_terms = (
        metadata["vocabulary"] * (metadata["term_block"] == 0) - shares.shape[1]
    )
    sides = members if metadata["low_block"] == metadata["high_block"] else blocks
    left, right = np.nonzero(sides[:, None] != sides)
    observed_sums = [
        ((shares[i] - shares[j]) ** 2 // shares[j]).sum() for i, j in zip(left, right)
    ]
    values = np.array(observed_sums, np.int64) + unseen_terms * (
        (unseen[left] - unseen[right]) ** 2 // unseen[right]
    )
    pairs = group_rows.select(_GROUP_KEYS).take(left)
    return pairs.append_column("item", group_rows["source"].take(right)).append_column(
        "value", [values]
    )


def _pair_divergences(
    shares: DataFrame, groups: DataFrame, block_groups: int, block_terms: int
) -> DataFrame:
    num_term_blocks = greatest(ceil(col("vocabulary") / block_terms), lit(1))
    term_rows = shares.select(
        "lang",
        "member",
        "members",
        "term",
        "share",
        pmod(xxhash64("term"), num_term_blocks).alias("term_block"),
    )
    group_rows = groups.select(
        *_GROUP_KEYS,
        "member",
        "members",
        "vocabulary",
        smoothed_share(lit(0), col("total"), col("vocabulary")).alias("share"),
        explode(sequence(lit(0), num_term_blocks - 1)).alias("term_block"),
    )
    block = _integer_divide(col("member"), block_groups)
    other_block = col("other")
    all_blocks = explode(
        sequence(lit(0), _integer_divide(col("members") - 1, block_groups))
    )
    replicated = term_rows.unionByName(group_rows, allowMissingColumns=True).withColumn(
        "other", all_blocks
    )
    block_cols = {
        "block": block,
        "low_block": least(block, other_block),
        "high_block": greatest(block, other_block),
    }
    cells = (
        replicated.withColumns(block_cols).drop("other", "members").groupBy(_CELL_KEYS)
    )
    partial_sums = cells.applyInArrow(
        _cell_divergences, "lang string, source string, item string, value long"
    )
    return partial_sums.groupBy(*_GROUP_KEYS, "item").agg(F.sum("value").alias("value"))


def _rank_values(values: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return values.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def source_divergences(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    top_terms: int = TOP_TERMS,
    block_groups: int = 32,
    block_terms: int = 8192,
) -> DataFrame:
    """Rank the most divergent sources and the most overrepresented terms for each ``lang`` and ``source``.

    Terms are runs of lowercased ASCII letters and non-ASCII characters. Each language keeps the terms that occur in at
    least ``min_documents`` of its documents. Where ``part`` is *pair*, ``item`` is each other source in the language
    and ``value`` is the divergence from it over all kept terms. Where ``part`` is *term*, ``item`` is each of the
    ``top_terms`` terms most overrepresented relative to the language. ``rank`` starts at 1, with ties broken by item.

    Null text, language and source are treated as empty. Texts are not truncated, and duplicate rows count as separate
    documents. A group without terms still gets pair rows, with value 0 if its language keeps no terms. Other columns
    are ignored, and empty input returns no rows. ``block_groups`` and ``block_terms`` set the cube's cell size and do
    not affect the result.
    """
    if min(block_groups, block_terms) < 1:
        raise ValueError("a block holds at least one group and one term")
    group_cols = (
        coalesce(col(name).cast("string"), lit("")).alias(name) for name in _GROUP_KEYS
    )
    texts = documents.select(*group_cols, sanitized_text())
    with releasing_shuffles(documents.sparkSession):
        counts = materialize(term_counts(texts, min_documents))
    group_lookup = _build_group_lookup(texts, counts)
    vocab_size = col("vocabulary")
    shares = group_lookup.attach(counts, spread=xxhash64("term")).withColumns(
        {
            "share": smoothed_share(col("count"), col("total"), vocab_size),
            "lang_share": smoothed_share(
                col("lang_count"), col("lang_total"), vocab_size
            ),
        }
    )
    excess = col("share") - col("lang_share")
    divergence = _integer_divide(excess * excess, col("lang_share")).alias("value")
    overrepresented = shares.filter(excess > 0).select(
        *_GROUP_KEYS, col("term").alias("item"), divergence
    )
    # Spark applies this limit in each task before the shuffle, so no task ranks a source's entire vocabulary.
    terms = _rank_values(overrepresented, "term").filter(col("rank") <= top_terms)
    return _rank_values(
        _pair_divergences(shares, group_lookup.rows, block_groups, block_terms), "pair"
    ).unionByName(terms)


def run_source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank its overrepresented terms and the other sources in its language by divergence."""
    return source_divergences(read_documents(spark, data_dir))
