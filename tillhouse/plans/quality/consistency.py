"""Checks for issues the financial integrity rule misses: inconsistent totals and duplicate dimension keys."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.columns import with_double_amounts
from tillhouse.functions.keys import surrogate_key
from tillhouse.plans.layers.silver import clean_sales, standardize
from tillhouse.sources.datasets import read_records


def find_inconsistent_totals(
    sales: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return standardized records whose total differs from quantity times price by more than ``tolerance``."""
    expected = F.round(col("quantity") * col("price_per_unit"), 2)
    return sales.select(
        "transaction_id",
        "item",
        "location",
        "transaction_date",
        "quantity",
        "price_per_unit",
        "total_spent",
        expected.alias("expected_total"),
        (col("total_spent") - expected).alias("difference"),
        "file_name",
    ).filter(F.abs("difference") > tolerance)


def compute_join_fanout(sales: DataFrame) -> DataFrame:
    """Compute the fan-out per item key of joining clean sales to the item dimension, without running the join."""
    dimension_rows = sales.groupBy("item", "price_per_unit").agg(
        count("*").alias("facts"), F.sum("total_spent").alias("revenue")
    )
    dimension_count = count("*")
    fact_count = F.sum("facts")
    revenue = F.sum("revenue")
    fanout = dimension_rows.groupBy("item").agg(
        dimension_count.alias("dimension_rows"),
        fact_count.alias("fact_rows"),
        revenue.alias("true_revenue"),
        (dimension_count * fact_count).alias("joined_rows"),
        (dimension_count * revenue).alias("joined_revenue"),
        (dimension_count == 1).alias("key_is_unique"),
    )
    return fanout.select(surrogate_key("item").alias("item_key"), "*")


def run_inconsistent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose total differs from quantity times price by more than a cent."""
    return with_double_amounts(
        find_inconsistent_totals(standardize(read_records(spark, data_dir)))
    )


def run_star_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate item dimension keys would inflate row counts and revenue when joined to facts."""
    return with_double_amounts(
        compute_join_fanout(clean_sales(read_records(spark, data_dir)))
    )
