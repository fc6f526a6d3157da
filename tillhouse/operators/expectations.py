"""Named data quality rules that either drop failing rows or only count them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, count, count_if, expr, inline, lit, struct


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that rows should satisfy. A null result counts as a failure."""

    name: str
    predicate: str
    on_failure: Literal["drop", "warn"] = "drop"

    @property
    def passes(self) -> Column:
        return expr(self.predicate).eqNullSafe(True)


def expect_or_drop(
    df: DataFrame, rule: Rule, observation: Observation | None = None
) -> DataFrame:
    """Drop failing rows. Once the result is written, ``observation`` holds the ``kept`` and ``dropped`` counts."""
    if observation is not None:
        df = df.observe(
            observation,
            count_if(rule.passes).alias("kept"),
            count_if(~rule.passes).alias("dropped"),
        )
    return df.filter(rule.passes)


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every rule with ``on_failure="drop"``."""
    for rule in rules:
        if rule.on_failure == "drop":
            df = expect_or_drop(df, rule)
    return df


def count_rule_results(
    df: DataFrame, rules: Sequence[Rule], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count the passing and failing rows per rule and group, evaluating all rules in a single pass."""
    pass_counts = [count_if(rule.passes) for rule in rules]
    outcomes = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.on_failure).alias("on_failure"),
            pass_count.alias("passed"),
            (count("*") - pass_count).alias("failed"),
        )
        for rule, pass_count in zip(rules, pass_counts)
    ]
    return (
        df.groupBy(*group_by)
        .agg(array(*outcomes).alias("outcomes"))
        .select(*group_by, inline("outcomes"))
    )
