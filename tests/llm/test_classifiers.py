"""Tests for the quality, toxicity and URL classifiers. The toxic and low-quality examples here are synthetic."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import boosting, classifying, ngrams, quality, toxicity, url_filter
from tillhouse.llm.tables import read_labels

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def is_held_out(id_: int) -> bool:
    return zlib.crc32(str(id_).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "label"),
    [(quality.run_quality_scores, "quality"), (toxicity.run_toxicity_scores, "toxic")],
)
def test_held_out_accuracy_on_sample_data(spark, job, label):
    # The smaller samples hold out only a handful of toxic documents.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (
        job(spark, data_dir)
        .join(read_labels(spark, data_dir), "doc_id", "left")
        .collect()
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1 for row in rows
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in rows
                    if row.held_out and row[label] == value
                ]
            )
            >= 0.85
        )


def test_training_sample_respects_limits_and_excludes_held_out_rows(spark):
    docs = documents(spark, [(id_, f"{id_} " + "x" * 96) for id_ in range(100, 300)])
    labels = spark.createDataFrame(
        [(id_, id_ % 3, None) for id_ in [*range(100, 400), 102]], LABEL_SCHEMA
    )
    for limits, size in (
        (classifying.SampleLimits(30, 10**6), 30),
        (classifying.SampleLimits(30, 1050), 10),
    ):
        texts, targets = classifying.sample_training_data(
            docs, labels, "quality", limits
        )
        ids = [int(text.split()[0]) for text in texts.to_pylist()]
        assert len(set(ids)) == size and not any(map(is_held_out, ids))
        assert targets.tolist() == [id_ % 3 for id_ in ids] and set(targets) == {0, 1}
        assert (
            classifying.sample_training_data(
                docs.repartition(5), labels, "quality", limits
            )[0]
            == texts
        )


def test_filters_preserve_clean_and_edge_case_rows(spark):
    clean = [(id_, generate_text(id_, 5 + id_)) for id_ in range(120)]
    low_quality = [
        (id_, generate_text(id_, 40).replace(" ", "### ")) for id_ in range(200, 240)
    ]
    toxic = [
        (id_, f"{generate_text(id_, 30)} you “Nitwit” {generate_text(-id_, 30)}")
        for id_ in range(300, 340)
    ]
    long_toxic = (999, f"{generate_text(999, 25_000)} you nitwit")
    label_rows = [
        (id_, int(id_ // 100 != 2), int(id_ // 100 == 3))
        for id_, _ in clean + low_quality + toxic
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(
            [*label_rows, (None, 0, 1), (900, None, None)], LABEL_SCHEMA
        )
    )
    docs = documents(
        spark, [*clean, *low_quality, *toxic, long_toxic, *edge_case_documents()]
    )

    high_quality_df = quality.filter_by_quality(docs, quality.fit_quality(docs, labels))
    non_toxic_df = toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))
    assert high_quality_df.dtypes == non_toxic_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(high_quality_df.select("doc_id", "text")) == sort_rows(
        [*clean, *toxic, long_toxic, *edge_case_documents()]
    )
    assert collect_sorted_tuples(non_toxic_df.select("doc_id", "text")) == sort_rows(
        [*clean, *low_quality, *edge_case_documents()]
    )


@pytest.mark.parametrize("rows", [edge_case_documents(), []], ids=["odd", "empty"])
def test_no_documents_are_dropped_without_labels(spark, rows):
    docs = documents(spark, rows)
    labels = spark.createDataFrame([], LABEL_SCHEMA)
    for fit, expected_score in (
        (quality.fit_quality, 0.5),
        (toxicity.fit_toxicity, 0.0),
    ):
        scores = classifying.predict_documents(docs, fit(docs, labels), 0.3)
        assert [row.score for row in scores.collect()] == [expected_score] * len(rows)


def test_raises_when_all_labels_are_low_quality_or_toxic(spark):
    docs = documents(spark, [(1, "fine")])
    texts = pa.array(["one", "two"])
    with pytest.raises(ValueError, match="both classes"):
        quality.filter_by_quality(docs, quality.fit_on_texts(texts, np.zeros(2)))
    with pytest.raises(ValueError, match="both classes"):
        toxicity.drop_toxic(docs, toxicity.fit_on_texts(texts, np.ones(2)))
    assert (
        quality.filter_by_quality(docs, quality.fit_on_texts(texts, np.ones(2))).count()
        == 1
    )


def test_score_threshold_is_inclusive(spark):
    features = ngrams.Features.common_in(pa.array(["word"]), ngrams.word_grams, 1)
    model = ngrams.LinearModel(features, -np.ones(len(features.hashes)), 0.0)
    docs = documents(spark, [(1, "")])
    assert classifying.predict_documents(docs, model, 0.5).first()[2:] == (0.5, 1)
    assert (
        quality.filter_by_quality(docs, model, 0.5).count(),
        toxicity.drop_toxic(docs, model, 0.5).count(),
    ) == (1, 0)


def to_dense(indicators: ngrams.IndicatorMatrix) -> np.ndarray:
    matrix = np.zeros((indicators.height, indicators.width))
    matrix[indicators.rows, indicators.features] = 1
    return matrix


def noisy_examples(
    num_rows: int = 60, seed: int = 0
) -> tuple[ngrams.IndicatorMatrix, np.ndarray]:
    rng = np.random.default_rng(seed)
    matrix = rng.random((num_rows, 6)) < 0.4
    labels = matrix @ [3, 2, -2, -3, 0, 0] + rng.normal(0, 1.5, num_rows) > 0
    return ngrams.IndicatorMatrix(*np.nonzero(matrix), *matrix.shape), labels.astype(
        float
    )


def test_linear_svm_matches_projected_gradient_descent(monkeypatch):
    monkeypatch.setattr(quality, "_BIAS_FEATURE", 1.0)
    (indicators, labels), train_mask = noisy_examples(), np.ones(60, bool)
    ratios = quality.log_count_ratios(indicators, labels, train_mask)
    signed_features = (2 * labels - 1)[:, None] * np.column_stack(
        [to_dense(indicators) * ratios, np.ones(60)]
    )
    duals = np.zeros(60)
    step = 1 / np.linalg.norm(signed_features, 2) ** 2
    for _ in range(20_000):
        duals = np.clip(
            duals - step * (signed_features @ (duals @ signed_features) - 1), 0, 1
        )
    weights, bias = quality.fit_linear_svm(indicators, labels, train_mask, cost=1)
    assert [*weights, bias] == pytest.approx(
        duals @ signed_features * [*ratios, 1], abs=0.08
    )


def test_logit_pairing_matches_proximal_gradient_descent():
    (indicators, labels), (originals, _), (swapped, _) = (
        noisy_examples(),
        noisy_examples(3, 1),
        noisy_examples(3, 2),
    )
    matrix = to_dense(indicators)
    diffs = to_dense(originals) - to_dense(swapped)
    l1_penalties = np.full(6, 0.5)
    ref_weights = np.zeros(6)
    ref_bias = 0.0
    step = 0.01
    for _ in range(20_000):
        errors = ngrams.logistic(matrix @ ref_weights + ref_bias) - labels
        updated = ref_weights - step * (
            errors @ matrix
            + 2 * diffs.T @ diffs @ ref_weights
            + toxicity._L2_PENALTY * ref_weights
        )
        ref_weights = np.sign(updated) * np.maximum(
            abs(updated) - step * l1_penalties, 0
        )
        ref_bias = ref_bias - step * errors.sum()
    weights, bias = toxicity._fit_with_logit_pairing(
        indicators, labels, originals, swapped, l1_penalties, pairing=2
    )
    assert [*weights, bias] == pytest.approx([*ref_weights, ref_bias], abs=0.03)


def test_solvers_log_failure_to_converge(monkeypatch, caplog):
    indicators, labels = noisy_examples()
    monkeypatch.setattr(quality, "_EPOCHS", 1)
    monkeypatch.setattr(toxicity, "_ROUNDS", 1)
    quality.fit_linear_svm(indicators, labels, np.ones(60, bool), cost=1)
    toxicity._fit_with_logit_pairing(
        indicators, labels, indicators, indicators, np.ones(6), pairing=1
    )
    assert caplog.text.count("has not converged") == 2


def test_linear_svm_reaches_unit_margin_on_separable_data():
    texts = pa.array(
        [
            f"{generate_text(seed, 12)} {'good' if seed % 3 else 'bad'}"
            for seed in range(90)
        ]
    )
    labels = (np.arange(90) % 3 > 0).astype(float)
    indicators = ngrams.Features.common_in(texts, ngrams.word_grams, 1).indicators(
        texts
    )
    weights, bias = quality.fit_linear_svm(
        indicators, labels, np.ones(90, bool), cost=100
    )
    assert (
        (2 * labels - 1) * (indicators.times(weights) + bias)
    ).min() == pytest.approx(1, abs=0.03)


def test_logit_pairing_reduces_identity_term_bias():
    def make_text(seed: int, *phrase: str) -> str:
        return (
            f"{generate_text(seed, 8)}. {' '.join(phrase)} {generate_text(-seed, 3)}."
        )

    # One identity term appears only in toxic examples, some of which contain no recurring toxic word.
    toxic = [
        make_text(seed, "the", "sikh", "is", "vile" if seed % 5 else f"rare{seed}")
        for seed in range(1, 61)
    ]
    neutral = [
        make_text(seed, "the", ("hindu", "catholic", "atheist")[seed % 3], "is", "here")
        for seed in range(100, 300)
    ]
    texts = pa.array(toxic + neutral)
    labels = np.repeat([1.0, 0.0], [len(toxic), len(neutral)])
    eval_texts = pa.array(
        ["the sikh is cooking", "the hindu is cooking", "the hindu is vile"]
    )

    baseline = toxicity.fit_on_texts(texts, labels, pairing=0).scores(eval_texts)
    paired = toxicity.fit_on_texts(texts, labels).scores(eval_texts)
    assert baseline[0] - baseline[1] > 0.5
    assert abs(paired[0] - paired[1]) < 0.05 and paired[2] > 0.5


def test_detects_unseen_insult_variants_by_stem():
    def make_text(seed: int, *stems: str) -> str:
        return " ".join(
            [
                generate_text(seed, 10),
                *(f"{stem}{seed}x{i}" for i, stem in enumerate(stems)),
            ]
        )

    # The neutral stem shares a prefix with the toxic one, and every variant of either is unique.
    texts = [
        make_text(seed, *["blockhead" if seed % 4 == 0 else "blockade"] * 3)
        for seed in range(120)
    ]
    model = toxicity.fit_on_texts(
        pa.array(texts), (np.arange(120) % 4 == 0).astype(float)
    )
    toxic, neutral = model.scores(
        pa.array(
            [make_text(500, *["blockhead"] * 3), make_text(501, *["blockade"] * 3)]
        )
    )
    assert neutral < 0.1 and toxic > 0.9


def test_counterfactuals_swap_whole_words_within_term_group():
    texts = pa.array(["A Woman waved. Many mangoes! The men left"])
    originals, swapped = toxicity.generate_counterfactuals(
        texts, [("man", "woman"), ("men", "women")]
    )
    assert set(zip(originals, swapped)) == {
        ("a woman waved", "a man waved"),
        (" the men left", " the women left"),
    }


def make_pages(spark, urls: list[str | None]):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def test_url_parsing_and_rule_matching(spark):
    cases = {
        "https://Blog.EXAMPLE.org/en/12?q=/x#y": (
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.com/de/#://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/fr/"
        + "é" * 100_000: ("a.com", "/fr/" + "é" * 100_000, "com/fr/", "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None),
        "http://example.org?/es/": ("example.org", "", None),
        "http://Éa.org:80/\n": ("Éa.org:80", "/\n", None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = make_pages(spark, list(cases))
    result = (
        url_filter.classify_urls(pages.union(pages), trees=1)
        .orderBy("page_id")
        .collect()
    )
    assert result[::2] == result[1::2]
    assert [
        row[1 : 1 + len(expected)] for row, expected in zip(result[::2], cases.values())
    ] == list(cases.values())
    assert {row.verdict for row in result} == {"allow", "block"}
    assert url_filter.classify_urls(make_pages(spark, [])).count() == 0


def test_trees_generalize_rules_to_unseen_hosts(spark):
    rng = random.Random(7)

    def make_url(is_spam: bool, host: str) -> str:
        path = (
            f"{rng.getrandbits(70)}?a=1&b={rng.getrandbits(20)}"
            if is_spam
            else generate_text(rng.random(), 3).replace(" ", "/")
        )
        return f"https://www.{host}/{path}"

    urls = [make_url(i % 2, ("plain.test", "spam.test")[i % 2]) for i in range(200)]
    urls += [
        make_url(i % 2, f"site{i}.test"[: rng.randint(4, 8)] + ".test")
        for i in range(100)
    ]
    rules = [
        url_filter.Rule("allow", "plain.test", ""),
        url_filter.Rule("block", "spam.test", ""),
    ]
    result = url_filter.classify_urls(make_pages(spark, urls), rules, trees=3)
    assert (
        np.mean(
            [
                (row.verdict == "block") == row.page_id % 2
                for row in result.filter("rule IS NULL").collect()
            ]
        )
        >= 0.95
    )
    assert not any(
        word in result._jdf.queryExecution().executedPlan().toString()
        for word in ("Python", "Arrow")
    )


def test_trees_learn_from_labelled_urls_and_block_rule_wins_ties(spark):
    def make_url(i: int) -> str:
        return f"https://site{i}.test/{('garden', 'casino', 'travel', 'pirate')[i % 4]}/{i}"

    labels = spark.createDataFrame(
        [(make_url(i), i % 2 == 1) for i in range(100, 400)],
        "url string, blocked boolean",
    )
    rules = [
        url_filter.Rule("allow", "a.test", "/x"),
        url_filter.Rule("block", "test", "/xyz"),
    ]
    urls = [*map(make_url, range(400, 441)), "http://a.test/xyz"]
    result = (
        url_filter.classify_urls(make_pages(spark, urls), rules, trees=3, labels=labels)
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in result] == ["allow", "block"] * 21 and result[
        -1
    ].rule == "test/xyz"


def test_trees_beat_majority_baseline_on_held_out_urls(spark):
    verdicts = url_filter.run_url_verdicts(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    accuracy = url_filter.held_out_accuracy(verdicts).first()
    assert accuracy.urls > 100 and accuracy.trees > max(
        0.9, accuracy.majority + 0.1
    ), accuracy


def test_boosted_stumps_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(0, 8, (300, 2))
    labels = matrix @ [1, -0.7] + rng.normal(0, 1, 300) > 1
    margins = np.full(300, np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    for _ in range(3):
        probs = ngrams.logistic(margins)
        grads, hessians = probs - labels, probs * (1 - probs)
        splits = [
            (column <= threshold, column > threshold)
            for column in matrix.T
            for threshold in range(7)
        ]
        best = max(
            splits,
            key=lambda split: sum(
                grads[leaf].sum() ** 2 / (hessians[leaf].sum() + 1) for leaf in split
            ),
        )
        for leaf in best:
            margins[leaf] -= 0.5 * grads[leaf].sum() / (hessians[leaf].sum() + 1)
    df = spark.createDataFrame(
        list(zip(*matrix.T.tolist(), labels.tolist())), "a int, b int, y boolean"
    )
    model = boosting.fit_boosted_trees(df, ["a", "b"], col("y"), trees=3, depth=1)
    assert [
        row[0] for row in df.select(model.probability()).collect()
    ] == pytest.approx(ngrams.logistic(margins))


def test_boosting_learns_feature_interaction(spark):
    df = (
        spark.range(2000)
        .selectExpr("int(id % 10) AS a", "int(id % 7) AS b")
        .selectExpr("*", "a > 5 AND b < 3 OR a = 0 AS y")
    )
    model = boosting.fit_boosted_trees(df, ["a", "b"], col("y"), trees=3)
    assert df.filter((model.probability() > 0.5) != col("y")).count() == 0


def test_entropy(spark):
    texts = spark.createDataFrame(
        [("",), ("aaaa",), ("ab😀.",), ("aab\n",)], "text string"
    )
    assert [
        row[0] for row in texts.select(url_filter.entropy(texts.text)).collect()
    ] == pytest.approx([0, 0, 2, 1.5])
