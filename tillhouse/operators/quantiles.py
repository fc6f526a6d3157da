"""Per-group quantiles that always return an observed value, without interpolation.

Exact quantiles are computed from a histogram. Counts are partially aggregated before the shuffle, so a task sorts only
a group's distinct values, regardless of its row count. For high-cardinality groups, ``compact_histogram`` first merges
the value ranges that do not contain the median.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    get,
    lit,
    min_by,
    percentile_approx,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import LookupTable
from tillhouse.operators.running import with_preceding_aggregates
from tillhouse.sources.scratch import materialize_and_measure

WEIGHT = "occurrences"
VALUES_PER_TASK = 100_000

_MAX_SPLIT_POINTS = 255


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value in each group."""
    return df.groupBy(*keys, value_col).agg(count("*").alias(WEIGHT))


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the cumulative count in ascending value order, and the group's total count. Nulls are not counted."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    weight = when(col(value_col).isNotNull(), col(WEIGHT))
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_position": F.sum(weight).over(window),
            "_size": F.sum(weight).over(group_window),
        }
    )


def lower_quantile(value_col: str, percent: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the ceil(percent * n / 100)-th smallest of a group's n values."""
    return F.min(when(col("_position") * 100 >= col("_size") * percent, col(value_col)))


def histogram_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, alias: str, *aggs: Column
) -> DataFrame:
    """Return one row per histogram group, with its lower median as ``alias`` and any additional aggregates."""
    return (
        with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(lower_quantile(value_col, 50).alias(alias), *aggs)
    )


def _with_range_index(values: DataFrame, max_splits: int) -> DataFrame:
    """Add ``range``, the number of sorted split points (``cuts``) <= ``value``, by binary search. Nulls get -1."""
    indexed = values.withColumn("range", when(col("value").isNull(), -1).otherwise(0))
    for bit in reversed(range(max_splits.bit_length())):
        next_index = col("range") + (1 << bit)
        can_advance = get("cuts", next_index - 1) <= col("value")
        indexed = indexed.withColumn(
            "range", when(can_advance, next_index).otherwise(col("range"))
        )
    return indexed.drop("cuts")


def _compact_histogram_once(values: DataFrame, max_splits: int, seed: int) -> DataFrame:
    """Split each group into ranges at sampled values, and collapse every range except the median's to its minimum."""
    value_hash = xxhash64(lit(seed), "value")
    size = col("size")
    sampled = values.groupBy("group", pmod(value_hash, lit(max_splits))).agg(
        min_by("value", value_hash).alias("cut"), count("*").alias("size")
    )
    splits = sampled.groupBy("group").agg(
        sort_array(collect_list("cut")).alias("cuts"), F.sum(size).alias("size")
    )
    binned = _with_range_index(
        LookupTable(splits, ["group"], size)
        .attach(values, spread=value_hash)
        .drop("size"),
        max_splits,
    )

    aggs = (
        F.min("value").alias("value"),
        F.sum(WEIGHT).alias(WEIGHT),
        count("*").alias("size"),
    )
    ranges = with_cumulative_counts(
        binned.groupBy("group", "range").agg(*aggs), ["group"], "value"
    )
    doubled_position = 2 * col("_position")
    total = col("_size")
    has_median = (
        (doubled_position >= total) & (doubled_position - 2 * col(WEIGHT) < total)
    ).eqNullSafe(True)
    ranges = LookupTable(
        ranges.withColumn("has_median", has_median), ["group", "range"], size
    )
    median_range = ranges.attach(
        binned, {"has_median": col("has_median")}, spread=value_hash
    ).filter("has_median")
    return median_range.select(values.columns).union(
        ranges.rows.filter(~col("has_median")).select(values.columns)
    )


def split_by_group_size(
    df: DataFrame, key: str, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into groups of at most ``limit`` rows and larger groups (None if there are none). Keys must be non-null."""
    sizes = df.groupBy(key).agg(count("*").alias("size"))
    oversized = LookupTable(
        sizes.filter(col("size") > limit), [key], col("size"), groups=count("*")
    )
    return (
        (oversized.lacking(df), oversized.holding(df))
        if oversized.measured["groups"]
        else (df, None)
    )


def compact_histogram(
    counts: DataFrame, keys: Sequence[str], value_col: str, limit: int = VALUES_PER_TASK
) -> DataFrame:
    """Reduce a histogram to at most ``limit`` values per group, preserving its lower medians and totals.

    All oversized groups are compacted together. Each iteration uses only aggregations, in which a task sees at most a
    few hundred rows of a group, and retains about 1% of the values. A billion distinct values take two iterations.
    """
    if limit < 16:
        raise ValueError(f"a task must be allowed 16 values at least, not {limit}")
    # Wrap the keys in a struct, because joining on them directly would drop groups with a null key.
    values = counts.select(
        struct(lit(0), *keys).alias("group"), col(value_col).alias("value"), WEIGHT
    )
    compacted = []
    for seed in itertools.count():
        values, metrics = materialize_and_measure(values, size=count("*"))
        if metrics["size"] <= limit:
            # With a single partition, computing the medians needs no further shuffle.
            compacted.append(values.coalesce(1))
            break
        within_limit, oversized = split_by_group_size(values, "group", limit)
        compacted.append(within_limit)
        if oversized is None:
            break
        values = _compact_histogram_once(
            oversized, min(limit // 4, _MAX_SPLIT_POINTS), seed
        )
    key_cols = (col("group")[key].alias(key) for key in keys)
    return reduce(DataFrame.union, compacted).select(
        *key_cols, col("value").alias(value_col), WEIGHT
    )


def overall_median(counts: DataFrame, value_col: str) -> object:
    """Return the lower median of a whole histogram, or None if it is empty. No task holds all its distinct values."""
    summed = (
        counts.dropna(subset=value_col)
        .groupBy(value_col)
        .agg(F.sum(WEIGHT).alias(WEIGHT))
    )
    values, metrics = materialize_and_measure(summed, size=F.sum(WEIGHT))
    ranked = with_preceding_aggregates(
        values, [], [asc(value_col)], sums={"_before": col(WEIGHT)}
    )
    return (
        ranked.filter(2 * (col("_before") + col(WEIGHT)) >= (metrics["size"] or 0))
        .agg(F.min(value_col))
        .first()[0]
    )


def weighted_median(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    count_alias: str | None = None,
) -> DataFrame:
    """Like ``lower_median``, but for rows weighted by ``occurrences``, such as those of a finer-grained histogram."""
    summed = counts.groupBy(*keys, value_col).agg(F.sum(WEIGHT).alias(WEIGHT))
    aggs = [F.sum(WEIGHT).alias(count_alias)] if count_alias else []
    return histogram_median(
        compact_histogram(summed, keys, value_col, VALUES_PER_TASK),
        keys,
        value_col,
        alias,
        *aggs,
    )


def lower_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    count_alias: str | None = None,
) -> DataFrame:
    """Return each group's exact lower median as ``alias`` and, optionally, its row count as ``count_alias``."""
    return weighted_median(
        df.select(*keys, value_col, lit(1).alias(WEIGHT)),
        keys,
        value_col,
        alias,
        count_alias,
    )


def approximate_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    alias: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each group's median from a fixed-size sketch, with a rank error of at most n / ``accuracy``."""
    return df.groupBy(*keys).agg(
        percentile_approx(value_col, 0.5, accuracy).alias(alias)
    )
