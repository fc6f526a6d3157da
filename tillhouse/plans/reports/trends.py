"""Revenue trends. Sales are pre-aggregated by day or week, so a window partition has at most one row per day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    unix_date,
    weekofyear,
    when,
    year,
)

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.categories import UNKNOWN
from tillhouse.functions.dates import week_start
from tillhouse.operators.expansion import fill_missing_days
from tillhouse.plans.layers.silver import read_period_sales
from tillhouse.settings import REPORT_PERIOD, Period

_YOY_OFFSET_DAYS = 52 * 7


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate sale count and revenue by location and date. Dates without sales are omitted."""
    return sales.groupBy("location", col("transaction_date").alias("date")).agg(
        count("*").alias("sale_count"), F.sum("total_spent").alias("revenue")
    )


def daily_revenue_trend(sales: DataFrame) -> DataFrame:
    """Return rolling seven-day and year-to-date revenue for every day from a location's first sale to its last."""
    location_window = Window.partitionBy("location").orderBy("date")
    daily_series = fill_missing_days(
        daily_revenue(sales), "location", ["sale_count", "revenue"]
    )
    ytd_window = Window.partitionBy("location", year("date")).orderBy("date")
    return daily_series.select(
        "*",
        F.sum("revenue").over(location_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue").over(ytd_window).alias("revenue_ytd"),
    )


def same_store_growth(sales: DataFrame, period: Period) -> DataFrame:
    """Compare each complete week's revenue with that of 52 weeks earlier, for stores with sales in both weeks."""
    week = col("week_start")
    weekly_revenue = (
        sales.filter(col("location") != UNKNOWN)
        .groupBy("location", week_start("transaction_date").alias("week_start"))
        .agg(F.sum("total_spent").alias("revenue"))
        .filter(period.holds(week) & period.holds(date_add(week, 6)))
    )
    location_window = Window.partitionBy("location").orderBy(unix_date(week))
    lagged_revenue = F.max("revenue").over(
        location_window.rangeBetween(-_YOY_OFFSET_DAYS, -_YOY_OFFSET_DAYS)
    )
    comparable_weeks = weekly_revenue.withColumn(
        "prior_revenue", lagged_revenue
    ).dropna(subset="prior_revenue")
    revenue = F.sum("revenue")
    prior_revenue = F.sum("prior_revenue")
    # An ISO week belongs to the year of its Thursday.
    iso_columns = year(date_add(week, 3)).alias("iso_year"), weekofyear(week).alias(
        "iso_week"
    )
    return comparable_weeks.groupBy(week, *iso_columns).agg(
        count("*").alias("stores"),
        revenue.alias("revenue"),
        prior_revenue.alias("prior_revenue"),
        when(
            prior_revenue > 0, safe_divide(revenue - prior_revenue, prior_revenue)
        ).alias("growth"),
    )


def run_daily_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Build a gap-filled daily revenue series per location, with rolling seven-day and year-to-date totals."""
    return with_double_amounts(
        daily_revenue_trend(read_period_sales(spark, data_dir, period))
    )


def run_weekly_same_store_growth(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compute weekly year-over-year revenue growth, including only stores with sales in both weeks."""
    return with_double_amounts(
        same_store_growth(read_period_sales(spark, data_dir, period), period)
    )
