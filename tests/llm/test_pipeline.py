"""End-to-end tests for the corpus pipeline. The toxic and low-quality texts are synthetic test data."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tillhouse.llm.shards import read_training_order
from tillhouse.sources.scratch import materialize


def write_corpus(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    passage = generate_text(-1, 120)
    clean = {id_: generate_text(id_, 30 + id_) for id_ in range(100)}
    low_quality = {
        id_: generate_text(id_, 40).replace(" ", "!! ").upper()
        for id_ in range(200, 230)
    }
    toxic = {
        id_: f"{generate_text(id_, 30)} nitwit {generate_text(-id_, 30)}"
        for id_ in range(300, 330)
    }
    duplicates = {400: clean[50], 401: clean[51].replace(" ", "  ")}
    with_passage = {
        id_: f"{generate_text(id_, 200)}{id_ % 2}{passage}{id_ % 2}"
        for id_ in (500, 501)
    }
    labels = [
        (id_, int(id_ not in low_quality), int(id_ in toxic))
        for id_ in clean | low_quality | toxic
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *(clean | low_quality | toxic | duplicates | with_passage).items(),
            *edge_case_documents(),
        ],
        labels,
    )

    docs_df, results = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        results.append(
            {row.doc_id: row.text for row in docs_df.filter("doc_id < 900").collect()}
        )
    assert results[0] == clean | toxic | duplicates | with_passage
    assert results[1] == clean | duplicates | with_passage
    assert results[2] == clean | with_passage
    assert results[3] == clean | {
        id_: text.replace(passage, "") for id_, text in with_passage.items()
    }
    assert [
        row.doc_id
        for row in docs_df.filter("doc_id >= 900").orderBy("doc_id").collect()
    ] == [900, 904, 904, 906, 907, 908]

    chunks_df = corpus_pipeline.run(spark, data_dir)
    assert {row.doc_id for row in chunks_df.collect()} == {
        row.doc_id for row in docs_df.collect()
    }

    index_rows = corpus_pipeline.write_shards(
        spark, data_dir, f"{data_dir}/shards", "key", keep_first=False
    ).collect()
    assert len(list(read_training_order(f"{data_dir}/shards"))) == len(index_rows)
    assert {row.sequence: row.n_tokens for row in index_rows} == dict(
        chunks_df.groupBy("sequence_id").sum("length").collect()
    )


@pytest.mark.parametrize("keep_first", [False, True])
def test_removes_repeated_passages_only_above_fifty_short_words(spark, keep_first):
    def make_passage(num_words: int) -> str:
        rng = random.Random(num_words)
        return " ".join(
            "".join(rng.choices("abcdefgh", k=rng.randint(3, 5)))
            for _ in range(num_words)
        )

    def make_text(id_: int, passage: str) -> str:
        return f"{generate_text(id_, 40)}{id_ % 10}{passage}{id_ % 10}{generate_text(-id_, 40)}"

    ids = [
        10 * num_words + copy_index
        for num_words in range(48, 61)
        for copy_index in range(3)
    ]
    assert all(200 <= len(make_passage(id_ // 10)) < 400 for id_ in ids)
    docs_df = documents(
        spark, [(id_, make_text(id_, make_passage(id_ // 10))) for id_ in ids]
    )
    actual = dict(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, "", keep_first)
        .select("doc_id", "text")
        .collect()
    )
    trimmed_ids = {id_ for id_ in ids if id_ >= 510 and (id_ % 10 or not keep_first)}
    assert actual == {
        id_: make_text(id_, "" if id_ in trimmed_ids else make_passage(id_ // 10))
        for id_ in ids
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
