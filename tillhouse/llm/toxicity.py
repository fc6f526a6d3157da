"""Score document toxicity with a classifier regularized against identity-term bias.

Abusive text often mentions a group, so a naive classifier learns to flag the identity term itself. To counter this,
each labelled sentence containing an identity term is paired with copies that mention another group, and the squared
logit difference is added to the loss. This is counterfactual logit pairing (Garg et al., 2019), applied to a sparse
logistic regression on n-grams.
"""

import logging
import re
from collections.abc import Sequence
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.classifying import (
    SampleLimits,
    filter_by_score,
    predict_documents,
    sample_training_data,
)
from tillhouse.llm.ngrams import (
    Features,
    IndicatorMatrix,
    LinearModel,
    logistic,
    stem_grams,
)
from tillhouse.llm.tables import read_documents, read_labels

log = logging.getLogger(__name__)

THRESHOLD = 0.5

# Identity terms by category. Terms are only swapped within a category, so the sentence stays grammatical.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "hispanic",
        "indian",
        "mexican",
        "white",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_MIN_DOC_FREQ = 2
_SWAPS_PER_SENTENCE = 2
_SMOOTHING = 20
_L2_PENALTY = 0.002
_NEW_FEATURES_PER_ROUND = 20
_ROUNDS = 200
_SWEEPS = 10
_TOLERANCE = 0.02


def generate_counterfactuals(
    texts: pa.Array, terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return parallel lists of lowercased sentences containing identity terms and copies with every term swapped."""
    replacements = {
        term: [other for other in group if other != term]
        for group in terms
        for term in group
        if len(group) > 1
    }
    if not replacements:
        return [], []
    term_regex = rf"\b(?:{'|'.join(map(re.escape, sorted(replacements, key=len, reverse=True)))})\b"
    pattern, rng = re.compile(term_regex), Random(0)
    originals, counterfactuals = [], []
    for text in texts.filter(
        pc.match_substring_regex(texts, term_regex, ignore_case=True)
    ).to_pylist():
        for sentence in filter(pattern.search, _SENTENCE.findall(text.lower())):
            for _ in range(_SWAPS_PER_SENTENCE):
                originals.append(sentence)
                counterfactuals.append(
                    pattern.sub(
                        lambda match: rng.choice(replacements[match[0]]), sentence
                    )
                )
    return originals, counterfactuals


def _compute_l1_penalties(
    indicators: IndicatorMatrix, labels: np.ndarray
) -> np.ndarray:
    """Compute per-feature L1 penalties. As in the adaptive lasso, individually weak predictors are penalized more."""
    toxic_counts = indicators.totals(labels)
    toxic_rate = labels.mean()
    clean_counts = indicators.totals(1 - labels)
    log_ratios = np.log(
        (toxic_counts / toxic_rate + _SMOOTHING)
        / (clean_counts / (1 - toxic_rate) + _SMOOTHING)
    )
    return 1 / np.maximum(np.abs(log_ratios), 1e-3) ** 2


def _fit_with_logit_pairing(
    indicators: IndicatorMatrix,
    labels: np.ndarray,
    before: IndicatorMatrix,
    after: IndicatorMatrix,
    l1_penalties: np.ndarray,
    pairing: float,
) -> tuple[np.ndarray, float]:
    """Minimize log loss + ``l1_penalties`` * |weights| + ``pairing`` / 2 * squared logit gaps by coordinate descent.

    Each round sweeps an active set: the nonzero weights, plus the few features that most violate the KKT conditions.
    """

    @cache
    def get_feature_rows(feature: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of texts with the feature, pairs whose swap removes it, and pairs whose swap adds it."""
        rows, before_rows, after_rows = (
            matrix.rows[matrix.features == feature]
            for matrix in (indicators, before, after)
        )
        return (
            rows,
            np.setdiff1d(before_rows, after_rows),
            np.setdiff1d(after_rows, before_rows),
        )

    weights = np.zeros(indicators.width)
    bias = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    logits = np.full(indicators.height, bias)
    gaps = np.zeros(before.height)
    for _ in range(_ROUNDS):
        grads = indicators.totals(logistic(logits) - labels) + pairing * (
            before.totals(gaps) - after.totals(gaps)
        )
        grads += _L2_PENALTY * weights
        violations = np.where(
            weights == 0,
            np.abs(grads) - l1_penalties,
            np.abs(grads + l1_penalties * np.sign(weights)),
        )
        if violations.max(initial=0) < _TOLERANCE:
            break
        candidates = np.flatnonzero((weights == 0) & (violations > 0))
        new_features = candidates[
            np.argsort(-(violations / l1_penalties)[candidates], kind="stable")[
                :_NEW_FEATURES_PER_ROUND
            ]
        ]
        active_set = [*np.flatnonzero(weights), *new_features]
        for _ in range(_SWEEPS):
            for feature in active_set:
                rows, removed, added = get_feature_rows(feature)
                probs = logistic(logits[rows])
                grad = (probs - labels[rows]).sum() + pairing * (
                    gaps[removed].sum() - gaps[added].sum()
                )
                grad += _L2_PENALTY * weights[feature]
                curvature = (
                    probs @ (1 - probs)
                    + pairing * (len(removed) + len(added))
                    + _L2_PENALTY
                )
                new_weight = weights[feature] - grad / curvature
                new_weight = np.sign(new_weight) * max(
                    abs(new_weight) - l1_penalties[feature] / curvature, 0
                )
                step = min(max(new_weight - weights[feature], -1), 1)
                weights[feature] += step
                logits[rows] += step
                gaps[removed] += step
                gaps[added] -= step
            probs = logistic(logits)
            step = min(
                max((labels - probs).sum() / (probs @ (1 - probs) + _L2_PENALTY), -1), 1
            )
            bias, logits = bias + step, logits + step
    else:
        log.warning(
            "the toxicity model has not converged in %d rounds; a slope of %.3g is left",
            _ROUNDS,
            violations.max(),
        )
    return weights, bias


def fit_on_texts(
    texts: pa.Array,
    labels: np.ndarray,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 5.0,
    l1_strength: float = 0.3,
) -> LinearModel:
    """Fit a model on labelled texts (1 is toxic). ``pairing`` weights the counterfactual loss, and 0 disables it.

    With no toxic examples every score is 0; with only toxic examples every score is 1.
    """
    features = Features.common_in(texts, stem_grams, _MIN_DOC_FREQ)
    if len(set(labels)) < 2:
        return LinearModel.of_nonzero(
            features,
            np.zeros(len(features.hashes)),
            np.inf if labels.any() else -np.inf,
        )
    before, after = (
        features.indicators(pa.array(sentences, pa.string()))
        for sentences in generate_counterfactuals(texts, terms)
    )
    indicators = features.indicators(texts)
    weights, bias = _fit_with_logit_pairing(
        indicators,
        labels,
        before,
        after,
        l1_strength * _compute_l1_penalties(indicators, labels),
        pairing,
    )
    return LinearModel.of_nonzero(features, weights, bias)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    bound: SampleLimits = SampleLimits(),
) -> LinearModel:
    """Fit a model for ``labels.toxic`` on a bounded sample from ``sample_training_data``, using only text features."""
    return fit_on_texts(*sample_training_data(documents, labels, "toxic", bound), terms)


def drop_toxic(
    documents: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Null text is scored as empty; duplicates score the same."""
    return filter_by_score(documents, model, lambda score: score < threshold)


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels and score every document."""
    documents = read_documents(spark, data_dir)
    return predict_documents(
        documents, fit_toxicity(documents, read_labels(spark, data_dir)), THRESHOLD
    )
