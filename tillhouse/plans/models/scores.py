"""Evaluation metrics for a model and its baseline on held-out data."""

import logging
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Score:
    """``model`` and ``baseline`` are values of ``metric`` over the held-out rows, or None if there are no rows."""

    metric: str
    held_out: int
    model: float | None
    baseline: float | None


class Predictions(NamedTuple):
    rows: DataFrame
    score: Score


def get_score_table(model_name: str) -> Table:
    return Table(
        "gold",
        f"{model_name}_score",
        "The model's score on held-out data, beside that of its baseline",
    )


def report_score(
    warehouse: Warehouse, model_name: str, predictions: Predictions
) -> DataFrame:
    """Log and store a model's score, and return its predictions."""
    score = predictions.score
    log.info(
        "%s, %d held out: %s %s, baseline %s",
        model_name,
        score.held_out,
        score.metric,
        score.model,
        score.baseline,
    )
    column_types = {
        "metric": "string",
        "held_out": "long",
        "model": "double",
        "baseline": "double",
    }
    columns = (
        lit(value).cast(column_types[name]).alias(name)
        for name, value in asdict(score).items()
    )
    warehouse.replace(
        get_score_table(model_name),
        warehouse.spark.range(1, numPartitions=1).select(*columns),
    )
    return predictions.rows
