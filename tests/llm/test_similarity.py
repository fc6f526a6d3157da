"""Test SimHash deduplication, embedding deduplication and top-k search against brute-force references."""

import random
import re

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.errors import PySparkException

from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    sort_rows,
    brute_force_component_ids,
    edge_case_documents,
    with_conflicting_columns,
    words,
)
from tillhouse.llm import embedding_dedup, simhash, top_k
from tillhouse.llm.tables import read_documents

NAN, INFINITY = float("nan"), float("inf")


def reference_fingerprint(text: str | None) -> int:
    tokens = re.findall(
        "[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    ids = [id_ for id_, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(
            ids,
            fingerprints,
            brute_force_component_ids(
                ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
            ),
        )
    )


def make_near_duplicates() -> list[tuple]:
    rows, tokens = [], words(1, 800)
    for id_ in range(40):
        tokens[id_ * 19] = f"Edit{id_}"
        rows.append((100 - id_, " ".join(tokens)))
    return [*rows, (1, "One two"), (2, "one\vTWO"), (3, "one\xa0two"), (4, "a b c d e")]


@pytest.mark.parametrize(
    "rows",
    [[*make_near_duplicates(), *edge_case_documents()], []],
    ids=["odd", "empty"],
)
def test_simhash_grouping_and_deduplication_match_reference(spark, rows):
    docs_df = documents(spark, rows)
    expected = reference_groups(rows)
    groups = [
        (id_, value % (1 << 64), component_id)
        for id_, value, component_id in simhash.simhash_groups(docs_df).collect()
    ]
    assert sort_rows(groups) == sort_rows(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    representatives = {
        (id_, value) for id_, value, component_id in expected if id_ == component_id
    }
    assert sort_rows(
        (row.doc_id, reference_fingerprint(row.text))
        for row in deduplicated_df.collect()
    ) == sort_rows(representatives)


def test_simhash_finds_all_matches_in_oversized_buckets(spark, as_if_large):
    rng = random.Random(3)
    fingerprints = [0, (1 << 64) - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 5]))
        )
        fingerprints.append(
            rng.choice(fingerprints[:20] + fingerprints[-5:]) ^ flip_mask
        )
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(zip(ids, signed)), "doc_id long, fingerprint long")
    expected = brute_force_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    grouped_df = simhash.group_fingerprints(df, block_rows=16).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(grouped_df) == sort_rows(zip(ids, expected))


@pytest.mark.parametrize("points", [10, 10**6, 10**10])
def test_grid_masks_tolerate_any_four_bit_flips(points):
    rng = random.Random(points)
    masks = simhash.choose_grid_masks(points, 4)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_simhash_matches_reference_on_sample_data(spark, small_dir):
    expected = reference_groups(
        collect_sorted_tuples(read_documents(spark, small_dir).select("doc_id", "text"))
    )
    result = collect_sorted_tuples(simhash.run_simhash_groups(spark, small_dir))
    assert result == sort_rows(
        (id_, f"{value:016x}", component_id) for id_, value, component_id in expected
    )


def embeddings(spark, rows: list[tuple]):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    )


def test_embedding_groups_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((6, 16))
    rows = [
        (
            id_,
            (
                (centroids[id_ % 6 if id_ > 150 else 0] + rng.normal(0, 0.16, 16))
                * (id_ + 1)
            ).tolist(),
            int(id_ % 7 == 0),
        )
        for id_ in range(300)
    ]
    rows += [
        rows[200],
        (301, rows[200][1], 0),
        (None, rows[201][1], 0),
        (302, [1e300], 5),
        (303, [1e-300, 0.0], 5),
    ]
    invalid_rows = [
        (400, None, 0),
        (401, [0.0], 0),
        (402, [0.0], 0),
        (403, [NAN], 0),
        (404, [INFINITY], 0),
        (405, [None], 0),
    ]
    invalid_rows += [(406, [], 0), (407, rows[0][1], None), (408, rows[0][1], None)]

    matrix = np.array(
        [
            np.pad(vector, (0, 16 - len(vector))) / np.abs(vector).max()
            for _, vector, _ in rows
        ]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    ids = [id_ for id_, *_ in rows]
    adjacency = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_component_ids(ids, lambda i, j: adjacency[i, j])
    expected = [
        (id_, int(degree) - 1, min_id, id_ == min_id)
        for id_, degree, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]
    expected += [(id_, 0, id_, True) for id_, *_ in invalid_rows]
    result_df = embedding_dedup.embedding_groups(
        embeddings(spark, rows + invalid_rows), miss_rate=1e-9, block_rows=20
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_recall_just_above_cosine_threshold(spark):
    rng, rows = np.random.default_rng(5), []
    for pair in range(1000):
        base, orthogonal = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        cosine = 0.98001 if pair % 2 else 0.97999
        rows += [
            (2 * pair, base.tolist(), 0),
            (
                2 * pair + 1,
                (cosine * base + (1 - cosine**2) ** 0.5 * orthogonal).tolist(),
                0,
            ),
        ]
    link_counts = dict(
        embedding_dedup.embedding_groups(embeddings(spark, rows))
        .select("vec_id", "n_links")
        .collect()
    )
    assert sum(link_counts[4 * pair] for pair in range(500)) == 0
    assert sum(link_counts[4 * pair + 2] for pair in range(500)) >= 498


def test_dense_cluster_is_compared_once_across_lsh_tables(spark, monkeypatch):
    row_counts = []
    original_compare = embedding_dedup._compare

    def spy_compare(tiles, *args):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(embedding_dedup, "_compare", spy_compare)
    rng = np.random.default_rng(8)
    matrix = rng.standard_normal(64) + rng.normal(0, 0.12, (500, 64))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    groups_df = embedding_dedup.embedding_groups(
        embeddings(spark, [(*row, 0) for row in enumerate(matrix.tolist())])
    )
    link_counts = dict(groups_df.select("vec_id", "n_links").collect())
    assert link_counts == dict(
        enumerate((unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1)
    ) and row_counts == [500]


def test_empty_embeddings_return_no_groups(spark):
    assert embedding_dedup.embedding_groups(embeddings(spark, [])).count() == 0


def search(
    spark, queries: list[tuple], candidates: list[tuple], **options: int
) -> list[tuple]:
    dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows, f"{id_column} long, vector array<long>")
        )
        for id_column, rows in (("query_id", queries), ("vec_id", candidates))
    )
    return collect_sorted_tuples(top_k.top_inner_products(*dfs, **options))


@pytest.mark.parametrize(
    "blocks",
    [{}, {"query_rows": 16, "candidate_rows": 70}],
    ids=["one_block", "many_blocks"],
)
def test_top_k_handles_ties_and_unequal_norms(spark, blocks):
    rng = np.random.default_rng(6)
    matrix = (
        rng.standard_normal((600, 12))
        * np.geomspace(9, 1, 12)
        * rng.lognormal(0, 1, (600, 1))
    ).astype(int)
    matrix[100:140], matrix[140:150], matrix[150] = matrix[7], 0, 2**28
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query in range(0, 600, 10):
        ranked = sorted(
            (-int(matrix[query] @ vector), id_)
            for id_, vector in enumerate(matrix)
            if id_ != query
        )
        expected += [
            (query, rank, id_, -score)
            for rank, (score, id_) in enumerate(ranked[:5], 1)
        ]
    edge_cases = [rows[0], (None, rows[1][1]), (700, None), (701, [None] * 12)]
    assert search(
        spark, rows[::10] + edge_cases, rows + edge_cases, **blocks
    ) == sort_rows(expected)


def test_top_k_handles_fewer_than_k_candidates(spark):
    assert search(spark, [(1, [1, 2])], [(1, [9, 9]), (2, [-3]), (3, [])]) == [
        (1, 1, 3, 0),
        (1, 2, 2, -3),
    ]
    assert search(spark, [(1, [1, 2])], []) == search(spark, [], [(1, [1, 2])]) == []


def test_quantize_floors_values_and_rejects_invalid_vectors(spark):
    rows = [
        (0, [0.999, -0.001], 0),
        (1, [NAN], 0),
        (2, [None], 0),
        (3, None, 0),
        (4, [-INFINITY], 0),
        (5, [2e7], 0),
    ]
    df = embeddings(spark, rows)
    quantized = [row[0] for row in df.select(top_k.quantize(df.embedding)).collect()]
    assert quantized == [[255, -1], *[None] * 4, [5_120_000_000]]
    overflow_df = embeddings(spark, [(0, [1e30], 0)])
    with pytest.raises(PySparkException, match="64 bits"):
        overflow_df.select(top_k.quantize(overflow_df.embedding)).collect()


def test_large_norm_vectors_score_exactly_and_raise_only_on_overflow(spark):
    candidates = [
        (1, [256, 0]),
        (2, [5_120_000_000, 0]),
        (3, [2**54 + 1, 0]),
        (4, [-(2**62), 0]),
        (5, [0, 2**62]),
    ]
    assert search(spark, [(0, [256, 0])], candidates, k=3) == [
        (0, 1, 3, 2**62 + 256),
        (0, 2, 2, 256 * 5_120_000_000),
        (0, 3, 1, 65_536),
    ]
    for component in (2**62, -(2**62)):
        with pytest.raises(Exception, match="64 bits"):
            search(spark, [(0, [256])], [(1, [component])])


def test_query_batches_do_not_shuffle_candidates(spark, monkeypatch):
    plans = []
    original_materialize = top_k.materialize

    def spy_materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(df)

    monkeypatch.setattr(top_k, "materialize", spy_materialize)
    rows = [(id_, [id_, 1]) for id_ in range(60)]
    assert len(search(spark, rows, rows, query_rows=12)) == 300 and len(plans) == 5
    assert not any(
        "Exchange" in plan.partition("MapInArrow")[2].partition("FileScan")[0]
        for plan in plans
    )


def test_top_k_matches_duckdb_sql_on_sample_data(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(top_k.TOP_INNER_PRODUCTS_SQL).fetchall()
    assert collect_sorted_tuples(
        top_k.run_top_inner_products(spark, medium_dir)
    ) == sort_rows(expected)
