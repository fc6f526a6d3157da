"""Price history, rolling master prices, and backtesting of a single master price per item."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lag, lead, lit, trunc, when

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import (
    WEIGHT,
    histogram,
    lower_median,
    weighted_median,
)
from tillhouse.plans.layers.silver import priced_records
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize


def _get_dated_sales_with_month(priced: DataFrame) -> DataFrame:
    return priced.filter(~col("date_assumed")).withColumn(
        "sale_month", month_start("transaction_date")
    )


def build_price_history(priced: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the monthly median price per item and location. ``valid_to`` is exclusive."""
    keys = ["item", "location"]
    monthly = lower_median(
        _get_dated_sales_with_month(priced),
        [*keys, "sale_month"],
        "price_per_unit",
        "price",
        "records",
    )
    month_window = Window.partitionBy(keys).orderBy("sale_month")
    price_changed = ~col("price").eqNullSafe(lag("price").over(month_window))
    periods = (
        monthly.withColumn("start", when(price_changed, col("sale_month")))
        .withColumn("valid_from", F.max("start").over(month_window))
        .groupBy(*keys, "valid_from", "price")
        .agg(F.sum("records").alias("records"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy(keys).orderBy("valid_from"))
    return periods.select(
        *keys, "valid_from", valid_to.alias("valid_to"), "price", "records"
    )


def rolling_master_prices(priced: DataFrame, window_months: int = 3) -> DataFrame:
    """Compute the exact lower median price over the trailing ``window_months`` for each month in which an item sold."""
    keys = ["item", "sale_month"]
    counts = materialize(
        histogram(_get_dated_sales_with_month(priced), keys, "price_per_unit")
    )
    windowed_counts = counts.withColumn(
        "age", explode(lit(list(range(window_months))))
    ).withColumn("sale_month", add_months("sale_month", "age"))
    medians = weighted_median(
        windowed_counts, keys, "price_per_unit", "master_price", "priced_records"
    )
    return medians.join(counts.select(keys).distinct(), keys, "semi").select(
        *keys, "priced_records", "master_price"
    )


def backtest_master_prices(priced: DataFrame) -> DataFrame:
    """Compute the master price's error against recorded prices per item and quarter."""
    # Undated records have no quarter, but they count towards the master price.
    quarter = when(~col("date_assumed"), trunc("transaction_date", "quarter"))
    counts = histogram(
        priced.withColumn("quarter_start", quarter),
        ["item", "quarter_start"],
        "price_per_unit",
    )
    counts = materialize(counts)
    master_prices = weighted_median(
        counts, ["item"], "price_per_unit", "master_price", "all_records"
    )
    error = col("master_price") - col("price_per_unit")
    weight = col(WEIGHT).cast("decimal(14,0)")
    return (
        lookup(counts, master_prices, ["item"], weight=col("all_records"))
        .filter(col("quarter_start").isNotNull())
        .groupBy("item", "quarter_start", "master_price")
        .agg(
            F.sum(WEIGHT).alias("records"),
            sum_or_zero(WEIGHT, error == 0).alias("exact_hits"),
            safe_divide(F.sum(error * weight), F.sum(WEIGHT)).alias("mean_error"),
            safe_divide(F.sum(F.abs(error) * weight), F.sum(WEIGHT)).alias(
                "mean_absolute_error"
            ),
            F.max(F.abs(error)).alias("max_absolute_error"),
        )
    )


def run_item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a slowly changing price dimension with one row per item, location and validity period."""
    return with_double_amounts(
        build_price_history(priced_records(read_records(spark, data_dir)))
    )


def run_rolling_master_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling three-month median price per item and month to track price increases."""
    return with_double_amounts(
        rolling_master_prices(priced_records(read_records(spark, data_dir)))
    )


def run_master_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error per item and quarter from using the master price in place of the recorded price."""
    return with_double_amounts(
        backtest_master_prices(priced_records(read_records(spark, data_dir)))
    )
