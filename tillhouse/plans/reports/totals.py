"""Dashboard aggregates: time rollups, payment mix, and approximations of metrics too costly to compute exactly."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    least,
    lit,
    percentile_approx,
    quarter,
    trunc,
    when,
    xxhash64,
    year,
)

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.categories import UNKNOWN, is_present
from tillhouse.functions.dates import month_start
from tillhouse.plans.layers.gold import SUMMARY_MEASURES, sales_measures
from tillhouse.plans.layers.silver import read_period_sales
from tillhouse.settings import REPORT_PERIOD, Period

PAYMENT_METHODS = ("Card", "Cash", "Wallet", UNKNOWN)

# 2^14 HyperLogLog registers give distinct counts a standard error below 1%, using at most 8 KB per group.
SKETCH_BITS = 14


def sales_rollup(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per location and chain-wide (null location).

    Each item is counted only in the first month it was sold within a period. This makes the distinct item count
    additive like the other measures, so all four levels can be aggregated from one row per location and month.
    """
    month = col("sale_month")
    previous_sale_month = col("sold_before")
    levels = ["year", "quarter", "month"]
    item_keys = ["item", "sale_month"]
    location_keys = ["is_chain", "location"]
    sales_with_month = sales.withColumn("sale_month", month_start("transaction_date"))
    item_totals = sales_with_month.groupingSets(
        [[*item_keys, "location"], item_keys], *item_keys, "location"
    ).agg(*sales_measures(), grouping("location").alias("is_chain"))
    item_totals = item_totals.withColumn(
        "sold_before",
        lag(month).over(Window.partitionBy(*location_keys, "item").orderBy(month)),
    )
    first_sale_flags = {
        level: ~trunc(previous_sale_month, level).eqNullSafe(trunc(month, level))
        for level in levels
    }
    first_sale_flags["all"] = previous_sale_month.isNull()
    sum_exprs = [F.sum(name).alias(name) for name in SUMMARY_MEASURES]
    monthly_totals = item_totals.groupBy(*location_keys, month).agg(
        *sum_exprs,
        *(
            count(when(flag, col("item"))).alias(f"new_in_{level}")
            for level, flag in first_sale_flags.items()
        ),
    )
    monthly_totals = monthly_totals.withColumns(
        {"year": year(month), "quarter": quarter(month), "month": F.month(month)}
    )
    totals = monthly_totals.groupingSets(
        [levels[:depth] + location_keys for depth in range(4)], *levels, *location_keys
    ).agg(
        *sum_exprs,
        *(
            F.sum(f"new_in_{level}").alias(f"new_in_{level}")
            for level in first_sale_flags
        ),
    )

    def get_value_at_finest_level(expr_for_level):
        candidates = (
            when(col(level).isNotNull(), expr_for_level(level))
            for level in reversed(levels)
        )
        return coalesce(*candidates, expr_for_level("all"))

    distinct_items = get_value_at_finest_level(
        lambda level: col(f"new_in_{level}")
    ).alias("distinct_items")
    return totals.select(
        get_value_at_finest_level(lit).alias("time_level"),
        *levels,
        "location",
        *SUMMARY_MEASURES,
        distinct_items,
    )


def payment_mix(sales: DataFrame) -> DataFrame:
    """Pivot monthly revenue per location by payment method, and add the cash share of sales with a known method."""
    method = col("payment_method")
    return sales.groupBy(
        "location", month_start("transaction_date").alias("sale_month")
    ).agg(
        *(
            sum_or_zero("total_spent", method == name).alias(f"{name.lower()}_revenue")
            for name in PAYMENT_METHODS
        ),
        sum_or_zero("total_spent", ~method.isin(*PAYMENT_METHODS)).alias(
            "other_revenue"
        ),
        safe_divide(count_if(method == "Cash"), count_if(method != UNKNOWN)).alias(
            "cash_share"
        ),
    )


def estimate_distinct_transactions(sales: DataFrame) -> DataFrame:
    """Return exact total and approximate distinct counts of transaction ids, cubed by location and month.

    One HyperLogLog sketch is built per location and month. Coarser groups merge them instead of rescanning the sales.
    """
    # Hash the id first, because the sketch would skip empty strings.
    hashed_id = when(is_present(col("transaction_id")), xxhash64("transaction_id"))
    monthly_sketches = sales.groupBy(
        "location", month_start("transaction_date").alias("sale_month")
    ).agg(
        count(hashed_id).alias("counted_ids"),
        hll_sketch_agg(hashed_id, SKETCH_BITS).alias("sketch"),
    )
    id_count = F.sum("counted_ids")
    return monthly_sketches.cube("location", "sale_month").agg(
        id_count.alias("counted_ids"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), id_count).alias(
            "distinct_ids"
        ),
    )


def estimate_ticket_quantiles(sales: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the amount paid, per location and chain-wide.

    Each estimate is an observed amount with a rank error of at most n / ``accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        col("total_spent").cast("double"), list(probabilities.values()), accuracy
    )
    stats = sales.rollup("location").agg(
        count("*").alias("sale_count"), quantiles.alias("quantiles")
    )
    return stats.withColumns(
        {name: col("quantiles")[index] for index, name in enumerate(probabilities)}
    ).drop("quantiles")


def run_sales_rollup(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Roll up sales by month, quarter, year and all time, per location and chain-wide."""
    return with_double_amounts(sales_rollup(read_period_sales(spark, data_dir, period)))


def run_payment_mix(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Show monthly revenue per location by payment method, which the fact table omits."""
    return with_double_amounts(payment_mix(read_period_sales(spark, data_dir, period)))


def run_approx_distinct_transactions(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate the distinct transaction count, to show how much duplicates inflate the reported count."""
    return estimate_distinct_transactions(read_period_sales(spark, data_dir, period))


def run_approx_ticket_quantiles(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Estimate the median and upper quantiles of the amount paid per sale."""
    return estimate_ticket_quantiles(read_period_sales(spark, data_dir, period))
