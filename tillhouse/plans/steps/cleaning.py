"""Steps that transform raw text into clean sales."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import derive_total
from tillhouse.functions.categories import OTHER_ITEM, UNKNOWN, normalize_category
from tillhouse.functions.parsing import parse_money, parse_quantity
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import approximate_median
from tillhouse.plans.layers.silver import (
    item_prices,
    get_valid_sales,
    priced_records,
    repair_records,
    standardize,
)
from tillhouse.plans.quality.profiling import value_counts
from tillhouse.sources.datasets import read_records

_REPAIR_OUTPUT_COLUMNS = [
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
]


def count_parsed_values(
    raw_df: DataFrame, columns: list[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct raw value in ``columns`` with its ``parser`` result and record count."""
    counts = value_counts(raw_df, columns)
    return with_double_amounts(
        counts.select(
            "column_name",
            "raw_value",
            parser(col("raw_value")).alias("value"),
            "occurrences",
        )
    )


def _get_records_by_repair_flag(
    spark: SparkSession, data_dir: str, flag_column: str
) -> DataFrame:
    return with_double_amounts(
        repair_records(read_records(spark, data_dir))
        .filter(flag_column)
        .select(_REPAIR_OUTPUT_COLUMNS)
    )


def run_normalize_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each raw item value after trimming and mapping missing-value placeholders to Other."""
    raw_df = read_records(spark, data_dir)
    return count_parsed_values(
        raw_df, ["item"], lambda text: normalize_category(text, OTHER_ITEM, trim=True)
    )


def run_normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how payment methods and locations are normalized. They are not trimmed, so padded placeholders are kept."""
    raw_df = read_records(spark, data_dir)
    return count_parsed_values(
        raw_df,
        ["payment_method", "location"],
        lambda text: normalize_category(text, UNKNOWN),
    )


def run_safe_cast_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed value of each raw quantity, or null if parsing fails."""
    return count_parsed_values(
        read_records(spark, data_dir), ["quantity"], parse_quantity
    )


def run_safe_cast_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the parsed amount of each raw price and total, or null if parsing fails."""
    return count_parsed_values(
        read_records(spark, data_dir), ["price_per_unit", "total_spent"], parse_money
    )


def run_date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the records with a valid transaction date and those that fall back to their ingest date."""
    is_fallback = col("date_assumed")
    grouped_by_date = standardize(read_records(spark, data_dir)).groupBy(
        "transaction_date"
    )
    return grouped_by_date.agg(
        count_if(~is_fallback).alias("dated"), count_if(is_fallback).alias("assumed")
    )


def run_filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records used to compute master prices: those with a named item and a parseable price."""
    priced_df = priced_records(read_records(spark, data_dir))
    return with_double_amounts(
        priced_df.select("transaction_id", "item", "price_per_unit", "file_name")
    )


def run_group_median(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate master prices with a fixed-size sketch, for high-cardinality price data."""
    priced_df = priced_records(read_records(spark, data_dir))
    return with_double_amounts(
        approximate_median(
            priced_df, ["item"], "price_per_unit", "master_price", accuracy
        )
    )


def run_left_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each record to its item's master price, for comparison with the recorded price."""
    raw_df = read_records(spark, data_dir)
    sales = standardize(raw_df).select("item", "transaction_id", "price_per_unit")
    return with_double_amounts(lookup(sales, item_prices(raw_df), ["item"]))


def run_derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each record's total alongside the total derived from its quantity and price."""
    sales = standardize(read_records(spark, data_dir)).select(_REPAIR_OUTPUT_COLUMNS)
    implied_total = derive_total(col("quantity"), col("price_per_unit"))
    return with_double_amounts(sales.withColumn("implied_total", implied_total))


def run_repair_price_from_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose price is imputed from their item's master price."""
    return _get_records_by_repair_flag(spark, data_dir, "price_from_master")


def run_repair_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose total is computed from quantity and price."""
    return _get_records_by_repair_flag(spark, data_dir, "total_computed")


def run_repair_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose quantity is computed from total and price."""
    return _get_records_by_repair_flag(spark, data_dir, "quantity_computed")


def run_repair_price_from_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records without a master price whose price is computed from total and quantity."""
    return _get_records_by_repair_flag(spark, data_dir, "price_computed")


def run_expect_or_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that pass the financial integrity check, flagging those that pass only after a repair."""
    is_repaired = (col("quantity_computed") | col("total_computed")).alias(
        "saved_by_repair"
    )
    return with_double_amounts(
        get_valid_sales(read_records(spark, data_dir)).select(
            *_REPAIR_OUTPUT_COLUMNS, is_repaired
        )
    )
