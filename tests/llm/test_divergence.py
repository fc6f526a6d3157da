import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    collect_sorted_tuples,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import divergence
from tillhouse.llm.tables import read_documents


def reference_divergences(rows: list[tuple], top_terms: int = 200) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = [
            term.encode().lower().decode()
            for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(term_counts: Counter, vocab: list[str]) -> dict[str, int]:
        total = sum(term_counts[term] for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // (total + len(vocab))
            for term in vocab
        }

    result = []
    for lang, sources in counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]
        lang_shares = compute_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in source_shares.items()
                if other != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in lang_shares.items()
                if sources[source][t] and p[t] > q
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                ]
    return sort_rows(result)


def audit(spark, rows: list[tuple], **options: int) -> list[tuple]:
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "text string, lang string, source string")
    )
    return collect_sorted_tuples(
        divergence.source_divergences(
            df.selectExpr("*", "0 AS term", "0 AS member"), **options
        )
    )


def test_divergences_match_hand_computed_values(spark):
    rows = [
        ("tea Tea bun", "en", "a"),
        ("TEA-bun", "en", "a"),
        ("bun7bun tea bun rare", "en", "b"),
    ]
    # The shares of "tea" and "bun" are 4/7 and 3/7 in source a, 2/6 and 4/6 in b, and 5/11 and 6/11 language-wide.
    assert audit(spark, rows) == [
        (
            "en",
            "a",
            "pair",
            "b",
            238_095_238**2 // 333_333_334 + 238_095_238**2 // 666_666_667,
            1,
        ),
        ("en", "a", "term", "tea", 116_883_117**2 // 454_545_455, 1),
        (
            "en",
            "b",
            "pair",
            "a",
            238_095_238**2 // 571_428_572 + 238_095_238**2 // 428_571_429,
            1,
        ),
        ("en", "b", "term", "bun", 121_212_121**2 // 545_454_546, 1),
    ]


@pytest.mark.parametrize(
    "blocks",
    [{}, {"block_groups": 3, "block_terms": 40}],
    ids=["one_cell", "many_cells"],
)
def test_handles_edge_cases_ties_and_skewed_source(spark, as_if_large, blocks):
    rng = random.Random(1)
    sources = [None, "", "é", "😀", "\uffff", *"abcde", *["hot"] * 5]
    rows = [
        (generate_text(i, i % 60), rng.choice(["en", None]), rng.choice(sources))
        for i in range(300)
    ]
    rows += [
        (generate_text(1, 300_000), "en", "hot"),
        (None, "en", "silent"),
        ("", "en", "mute"),
        ("123 !", "none", "a"),
    ]
    rows += [
        ("once", "none", "b"),
        *[("İ Ä ä a_b@c[d`e{f\x7fg\xa0h 😀 \uffff", "alone", "a")] * 3,
        ("a", "alone", "b"),
    ]
    assert audit(spark, rows, top_terms=7, **blocks) == reference_divergences(rows, 7)


def test_smoothed_share_is_exact_beyond_64_bits(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15]
    df = spark.createDataFrame([(count,) for count in counts], "count long")
    shares = df.select(
        divergence.smoothed_share(col("count"), lit(3 * 10**15), lit(7))
    ).collect()
    assert [row[0] for row in shares] == [
        1 + 10**9 * (count + 1) // (3 * 10**15 + 7) for count in counts
    ]


def test_returns_no_rows_without_documents_or_terms(spark):
    assert audit(spark, []) == audit(spark, [(None, None, None)]) == []


def test_divergences_match_reference_on_sample_data(spark, medium_dir):
    rows = read_documents(spark, medium_dir).select("text", "lang", "source").collect()
    assert collect_sorted_tuples(
        divergence.run_source_divergences(spark, medium_dir)
    ) == reference_divergences(rows)


def test_divergences_match_duckdb_sql(spark, small_dir):
    edge_cases = [
        (None, None, None),
        ("", "no terms", "a"),
        ("123", "no terms", "b"),
        *[("Ä ä A", "en", None)] * 3,
    ]
    sample_df = read_documents(spark, small_dir).select("text", "lang", "source")
    docs_df = sample_df.union(spark.createDataFrame(edge_cases, sample_df.schema))
    with duckdb.connect() as connection:
        expected = connection.register("documents", docs_df.toArrow()).sql(
            divergence.SOURCE_DIVERGENCES_SQL
        )
        assert collect_sorted_tuples(
            divergence.source_divergences(docs_df)
        ) == sort_rows(expected.fetchall())
