"""Shared text classifier utilities: the holdout split, bounded training samples and distributed scoring."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    octet_length,
    xxhash64,
)

from tillhouse.llm.ngrams import LinearModel, logistic
from tillhouse.llm.tables import doc_id, sanitized_text

FOLDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    documents: int = 10_000
    text_bytes: int = 24_000_000


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold, the fifth of ids excluded from training. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_training_data(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels by id hash from the labelled documents outside the holdout fold.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the maximum label and the
    lexicographically smallest text. The sample does not depend on how the tables are partitioned.
    """
    texts = documents.select(doc_id(), sanitized_text())
    train_labels = labels.filter(~is_held_out() & col(label_col).isin(0, 1)).select(
        doc_id(), col(label_col).alias("label")
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("bytes"))
    labelled = sizes.join(
        train_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"
    )

    labels_by_id = {}
    remaining_bytes = limits.text_bytes
    for row in (
        labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(limits.documents).collect()
    ):
        if row.bytes <= remaining_bytes:
            labels_by_id[row.doc_id], remaining_bytes = (
                row.label,
                remaining_bytes - row.bytes,
            )
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(labels_by_id, pa.int64())})
    )
    sample = (
        texts.join(broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    sample = sample.toArrow().sort_by("doc_id")
    pa.default_memory_pool().release_unused()
    return sample["text"].combine_chunks(), np.array(
        [labels_by_id[id_] for id_ in sample["doc_id"].to_pylist()], np.float64
    )


def score(model: LinearModel) -> Column:
    """Score the full ``text`` from 0 to 1. Null text is treated as empty and scored by the bias alone."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return arrow_udf(score_batch, "double")(sanitized_text())


def filter_by_score(
    documents: DataFrame,
    model: LinearModel,
    predicate: Callable[[Column | float], Column | bool],
) -> DataFrame:
    """Keep the rows whose score satisfies ``predicate``.

    Raises ``ValueError`` if a bias-only model, such as one trained on a single class, would reject every row.
    """
    if not len(model.weights) and not predicate(logistic(model.bias)):
        raise ValueError(
            "the model rejects every text alike; label examples of both classes"
        )
    return documents.filter(predicate(score(model)))


def predict_documents(
    documents: DataFrame, model: LinearModel, threshold: float
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if score >= threshold, else 0) for each row.

    Texts are scored without truncation, and null text is treated as empty. Duplicate rows are preserved and get the
    same score, ids may be null, and other columns are ignored. Empty input returns no rows.
    """
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
