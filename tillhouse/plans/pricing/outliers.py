"""Detect price outliers, such as data entry errors with a misplaced decimal point."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import (
    VALUES_PER_TASK,
    WEIGHT,
    split_by_group_size,
    weighted_median,
)
from tillhouse.plans.layers.silver import build_price_histogram, priced_records
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize, materialize_and_measure

_CLIPS_PER_PASS = 6


def find_price_outliers(raw: DataFrame, deviations: int = 5) -> DataFrame:
    """Return records with outlier prices, based on each item's median absolute deviation (MAD).

    A price is an outlier if its distance from the median exceeds both ``deviations`` MADs and half the absolute median.
    """
    distance = F.abs(col("price_per_unit") - col("master_price"))
    price_counts = materialize(build_price_histogram(raw))
    record_count = col("records")
    medians = weighted_median(
        price_counts, ["item"], "price_per_unit", "master_price", "records"
    )
    distances = lookup(price_counts, medians, ["item"], weight=record_count).withColumn(
        "distance", distance
    )
    mad_stats = weighted_median(
        distances, ["item", "master_price"], "distance", "median_deviation", "records"
    )
    return (
        lookup(priced_records(raw), mad_stats, ["item"], weight=record_count)
        .filter(
            (distance > col("median_deviation") * deviations)
            & (distance * 2 > F.abs("master_price"))
        )
        .select(
            "transaction_id",
            "item",
            "location",
            "price_per_unit",
            "master_price",
            "median_deviation",
            "file_name",
        )
    )


def _weighted_price() -> Column:
    return col("price_per_unit") * col(WEIGHT).cast("decimal(14,0)")


def _totals_by_window(prices: DataFrame, **totals: Column) -> DataFrame:
    """Add per-item aggregates using a window, which moves each item to one task. Later calls reuse the shuffle."""
    return prices.withColumns(
        {name: agg.over(Window.partitionBy("item")) for name, agg in totals.items()}
    )


def _totals_by_lookup(prices: DataFrame, **totals: Column) -> DataFrame:
    """Add per-item aggregates using a join, which keeps each item's prices distributed across tasks."""
    item_totals = prices.groupBy("item").agg(
        count("*").alias("prices"), *(agg.alias(name) for name, agg in totals.items())
    )
    return lookup(
        prices.drop(*totals), item_totals, ["item"], weight=col("prices")
    ).drop("prices")


def _clip_once(
    prices: DataFrame, deviations: float, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Run one sigma-clipping iteration: drop prices too far from their item's mean and flag the affected items."""
    weight, size = col(WEIGHT), col("size")
    # Scale the distance from the mean by the price count to keep it exact, so identical prices give exactly zero.
    scaled_distance = F.abs(
        (col("price_per_unit") * size.cast("decimal(14,0)") - col("total")).cast(
            "double"
        )
    )
    with_sums = with_totals(prices, size=F.sum(weight), total=F.sum(_weighted_price()))
    threshold = deviations * sqrt(col("squares") / size)
    return (
        with_totals(
            with_sums,
            squares=F.sum(weight * scaled_distance * scaled_distance),
            furthest=F.max(scaled_distance),
        )
        .filter(scaled_distance <= threshold)
        .withColumn("clipped", col("furthest") > threshold)
        .withColumn("rounds", col("rounds") + col("clipped").cast("int"))
        .drop("size", "total", "squares", "furthest")
    )


def _clip_until_converged(
    prices: DataFrame,
    deviations: float,
    with_totals: Callable[..., DataFrame],
    clips_per_pass: int,
) -> Iterator[DataFrame]:
    """Clip prices iteratively, yielding the remaining prices of the items that converged in each pass."""
    active = with_totals(prices, priced_records=F.sum(WEIGHT)).withColumn(
        "rounds", lit(0)
    )
    while True:
        for _ in range(clips_per_pass):
            active = _clip_once(active, deviations, with_totals)
        materialized, metrics = materialize_and_measure(
            active, unsettled=count_if("clipped")
        )
        yield materialized.filter(~col("clipped"))
        if not metrics["unsettled"]:
            return
        active = materialized.filter("clipped")


def compute_clipped_price_stats(
    raw: DataFrame, deviations: float = 3.09, prices_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute per-item price statistics after sigma clipping until no outliers remain.

    Clipping runs on the price histogram. Several iterations share one shuffle, and converged items are excluded from
    the next pass. Items with more than ``prices_per_task`` distinct prices use grouped aggregations instead of
    windows, so no single task holds all their prices.
    """
    small_groups, large_groups = split_by_group_size(
        materialize(build_price_histogram(raw)), "item", prices_per_task
    )
    converged = list(
        _clip_until_converged(
            small_groups, deviations, _totals_by_window, _CLIPS_PER_PASS
        )
    )
    if large_groups is not None:
        converged += _clip_until_converged(
            large_groups, deviations, _totals_by_lookup, 1
        )
    stats = (
        reduce(DataFrame.unionByName, converged)
        .groupBy("item", "priced_records", "rounds")
        .agg(
            F.sum(WEIGHT).alias("kept_records"),
            safe_divide(F.sum(_weighted_price()), F.sum(WEIGHT)).alias("mean_price"),
            F.min("price_per_unit").alias("min_price"),
            F.max("price_per_unit").alias("max_price"),
        )
    )
    return stats.select(
        "item",
        "priced_records",
        "kept_records",
        "rounds",
        "mean_price",
        "min_price",
        "max_price",
    )


def run_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose price is far from their item's median."""
    return with_double_amounts(find_price_outliers(read_records(spark, data_dir)))


def run_clipped_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's plausible price range and mean using iterative sigma clipping."""
    return with_double_amounts(
        compute_clipped_price_stats(read_records(spark, data_dir))
    )
