"""Score document quality using a support vector machine with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by its log-count ratio between the classes (Wang and Manning, 2012), and a hinge-loss
model is fitted by dual coordinate descent (Hsieh et al., 2008). Its margins are calibrated to probabilities by
Platt scaling, fitted on out-of-fold margins.
"""

import logging

import numpy as np
import pyarrow as pa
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
    style_grams,
)
from tillhouse.llm.tables import read_documents, read_labels

log = logging.getLogger(__name__)

THRESHOLD = 0.3

_MIN_TEXTS = 3
_SMOOTHING = 20
_BIAS_FEATURE = 10.0
_TOLERANCE = 0.02
_EPOCHS = 100
_CALIBRATION_FOLDS = 3


def log_count_ratios(
    indicators: IndicatorMatrix, labels: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in positive versus negative texts, over the ``train_mask`` rows.

    Smoothing is proportional to class size, so rare features stay near 0 regardless of class imbalance.
    """
    rates = []
    for class_mask in (labels * train_mask, (1 - labels) * train_mask):
        rates.append(
            indicators.totals(class_mask) / max(class_mask.sum(), 1)
            + _SMOOTHING / max(train_mask.sum(), 1)
        )
    return np.log(rates[0] / rates[1])


def fit_linear_svm(
    indicators: IndicatorMatrix, labels: np.ndarray, train_mask: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit an SVM on the ``train_mask`` rows, and return its weights for the unscaled indicators and its bias."""
    squared_ratios = log_count_ratios(indicators, labels, train_mask) ** 2
    signs = 2 * labels - 1
    hessian_diag = indicators.times(squared_ratios) + _BIAS_FEATURE**2
    offsets = np.searchsorted(indicators.rows, np.arange(indicators.height + 1))
    duals = np.zeros(indicators.height)
    weights = np.zeros(indicators.width)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        gradients = signs * (indicators.times(weights) + bias) - 1
        violates_kkt = train_mask & (
            ((gradients < -_TOLERANCE) & (duals < cost))
            | ((gradients > _TOLERANCE) & (duals > 0))
        )
        if not violates_kkt.any():
            break
        for row in rng.permutation(np.flatnonzero(violates_kkt | (duals > 0))):
            features = indicators.features[offsets[row] : offsets[row + 1]]
            gradient = signs[row] * (weights[features].sum() + bias) - 1
            step = (
                min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
                - duals[row]
            )
            if step:
                duals[row] += step
                weights[features] += step * signs[row] * squared_ratios[features]
                bias += step * signs[row] * _BIAS_FEATURE**2
    else:
        log.warning(
            "the quality model has not converged in %d epochs; %d examples still move",
            _EPOCHS,
            violates_kkt.sum(),
        )
    return weights, bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, lightly regularized toward slope 1."""
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = logistic(design_matrix @ coefs)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + np.eye(2)
        coefs -= np.linalg.solve(
            hessian, design_matrix.T @ (probs - labels) + coefs - prior
        )
    return max(coefs[0], 0.1), coefs[1]


def fit_on_texts(texts: pa.Array, labels: np.ndarray, cost: float = 1.0) -> LinearModel:
    """Fit a model on labelled texts (1 = good). If either class is missing, it predicts the smoothed positive rate."""
    features = Features.common_in(texts, style_grams, _MIN_TEXTS)
    if len(set(labels)) < 2:
        odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
        return LinearModel.of_nonzero(
            features, np.zeros(len(features.hashes)), np.log(odds)
        )

    indicators = features.indicators(texts)
    folds = np.empty(len(labels), int)
    margins = np.empty(len(labels))
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    for fold in range(_CALIBRATION_FOLDS):
        weights, bias = fit_linear_svm(indicators, labels, folds != fold, cost)
        margins[folds == fold] = (indicators.times(weights) + bias)[folds == fold]
    slope, intercept = _calibrate(margins, labels)
    weights, bias = fit_linear_svm(indicators, labels, np.ones(len(labels), bool), cost)
    return LinearModel.of_nonzero(features, slope * weights, slope * bias + intercept)


def fit_quality(
    documents: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> LinearModel:
    """Fit a model of ``labels.quality`` on a bounded sample from ``sample_training_data``, using only text features."""
    return fit_on_texts(*sample_training_data(documents, labels, "quality", bound))


def filter_by_quality(
    documents: DataFrame, model: LinearModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. Null text is scored as empty, and duplicates score equally."""
    return filter_by_score(documents, model, lambda score: score >= threshold)


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels, and score every document."""
    documents = read_documents(spark, data_dir)
    return predict_documents(
        documents, fit_quality(documents, read_labels(spark, data_dir)), THRESHOLD
    )
