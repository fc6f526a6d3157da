"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Features are small integers. Each tree level requires one aggregation over all rows, which produces a gradient
histogram by node, feature and value. The histogram size is independent of the row count.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, exp, expr, posexplode

from tillhouse.sources.scratch import materialize_and_measure

_L2_PENALTY = 1.0
_MIN_GAIN = 1.0

# One (feature value, gradient sum, hessian sum) entry per distinct value of a feature.
Histogram = list[tuple[int, float, float]]


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n routes rows at or below its threshold to 2n, and the rest to 2n + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, node: int = 1, *, numbers: bool = False) -> str:
        """Return a SQL expression for a row's leaf value, or for its leaf ID if ``numbers`` is set."""
        if node not in self.splits:
            return str(node) if numbers else f"{self.values[node]!r}D"
        feature, threshold = self.splits[node]
        left_sql, right_sql = (
            self.sql(child, numbers=numbers) for child in (2 * node, 2 * node + 1)
        )
        return f"if({feature} <= {threshold}, {left_sql}, {right_sql})"


@dataclass
class BoostedTrees:
    base: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Return the positive-class probability predicted from the feature columns."""
        margin = " + ".join([f"{self.base!r}D", *(tree.sql() for tree in self.trees)])
        return 1 / (1 + exp(-expr(margin)))


def _leaf_score(grad: float, hess: float) -> float:
    return grad**2 / (hess + _L2_PENALTY)


def _find_best_split(
    histograms: dict[str, Histogram], learning_rate: float
) -> tuple[str, int, float, float] | None:
    """Return the best split as (feature, threshold, left value, right value), or None if the gain is too small."""
    best_split, best_gain = None, _MIN_GAIN
    for feature, histogram in sorted(histograms.items()):
        total_grad = sum(entry[1] for entry in histogram)
        total_hess = sum(entry[2] for entry in histogram)
        left_grad = left_hess = 0.0
        for (value, bin_grad, bin_hess), (next_value, *_) in pairwise(
            sorted(histogram)
        ):
            left_grad = left_grad + bin_grad
            left_hess = left_hess + bin_hess
            child_stats = (left_grad, left_hess), (
                total_grad - left_grad,
                total_hess - left_hess,
            )
            gain = (
                _leaf_score(*child_stats[0])
                + _leaf_score(*child_stats[1])
                - _leaf_score(total_grad, total_hess)
            )
            # Use a tolerance so that Spark's floating-point summation order does not break ties between splits.
            if gain > best_gain * (1 + 1e-9):
                leaf_values = (
                    -learning_rate * stats[0] / (stats[1] + _L2_PENALTY)
                    for stats in child_stats
                )
                best_split = (feature, (value + next_value) // 2, *leaf_values)
                best_gain = gain
    return best_split


def _grow_tree(
    training_df: DataFrame,
    features: Sequence[str],
    model: BoostedTrees,
    depth: int,
    learning_rate: float,
) -> Tree:
    prob, row_count = col("chance"), col("rows")
    gradients_df = training_df.withColumn("chance", model.probability()).withColumns(
        {
            "slope": row_count * prob - col("positives"),
            "curvature": row_count * prob * (1 - prob),
        }
    )
    feature_values = posexplode(array(*features)).alias("feature", "value")
    tree = Tree()
    for level in range(depth):
        assigned_df = gradients_df.select(
            expr(tree.sql(numbers=True)).alias("node"),
            "slope",
            "curvature",
            feature_values,
        )
        histogram_df = assigned_df.groupBy("node", "feature", "value").agg(
            F.sum("slope"), F.sum("curvature")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *entry in histogram_df.collect():
            histograms[node][features[feature_index]].append(tuple(entry))
        best_splits = {
            node: _find_best_split(histograms[node], learning_rate)
            for node in histograms
            if node >> level
        }
        if not any(best_splits.values()):
            break
        for node, split in best_splits.items():
            if split:
                tree.splits[node], (
                    tree.values[2 * node],
                    tree.values[2 * node + 1],
                ) = (split[:2], split[2:])
    return tree


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit up to ``trees`` trees to a boolean ``label`` using Newton boosting on log loss. Null labels are ignored.

    Features must be non-null with at most a few hundred distinct values. With no labelled rows, the model predicts 0.5.
    """
    grouped = df.filter(label.isNotNull()).groupBy(*features)
    grouped = grouped.agg(count("*").alias("rows"), count_if(label).alias("positives"))
    training_df, totals = materialize_and_measure(
        grouped.hint("rebalance"), all=F.sum("rows"), positives=F.sum("positives")
    )
    positives = totals["positives"] or 0
    model = BoostedTrees(
        log((positives + 1) / ((totals["all"] or 0) - positives + 1)), []
    )
    while (
        len(model.trees) < trees
        and (
            tree := _grow_tree(training_df, features, model, depth, learning_rate)
        ).splits
    ):
        model.trees.append(tree)
    return model
