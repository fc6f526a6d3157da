"""Sales reports for national holidays and the chain's custom holidays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    lit,
    map_from_entries,
    month,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.dates import NATIONAL_HOLIDAYS, Holidays, holiday_flags
from tillhouse.plans.layers.calendar import days
from tillhouse.plans.layers.gold import SUMMARY_MEASURES, sales_measures
from tillhouse.plans.layers.silver import read_period_sales
from tillhouse.plans.reports.trends import daily_revenue
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_feast_days

BASELINE_OFFSETS = [-28, -21, -14, -7, 7, 14, 21, 28]


def compute_holiday_uplift(
    sales: DataFrame, period: Period, holidays: Holidays = NATIONAL_HOLIDAYS
) -> DataFrame:
    """Compare each location's holiday revenue with its same-weekday average over the four weeks before and after.

    The baseline excludes other holidays and dates outside the period. A day without sales counts as 0.
    """

    def revenue_on(day: Column) -> Column:
        return coalesce(try_element_at("by_day", day), lit(0)).cast("decimal(38,4)")

    def is_baseline_day(day: Column) -> Column:
        return period.holds(day) & ~holiday_flags(day, holidays)["is_holiday"]

    # The map is bounded: each location has at most one entry per day of the period.
    revenue_by_day = map_from_entries(collect_list(struct("date", "revenue")))
    holiday_dates = lit(
        [day for day in period if (day.month, day.day) in holidays]
    ).cast("array<date>")
    baseline_dates = F.filter(
        transform(lit(BASELINE_OFFSETS), lambda offset: date_add("date", offset)),
        is_baseline_day,
    )
    baseline_total = aggregate(
        "baseline", lit(0).cast("decimal(38,4)"), lambda acc, day: acc + revenue_on(day)
    )
    return (
        daily_revenue(sales)
        .groupBy("location")
        .agg(revenue_by_day.alias("by_day"))
        .withColumn("date", explode(holiday_dates))
        .withColumn("baseline", baseline_dates)
        .select(
            "location",
            "date",
            holiday_flags(col("date"), holidays)["holiday_name"].alias("holiday_name"),
            revenue_on(col("date")).alias("holiday_revenue"),
            size("baseline").alias("baseline_days"),
            safe_divide(baseline_total, size("baseline")).alias("baseline_revenue"),
        )
        .withColumn(
            "uplift_ratio",
            when(
                col("baseline_revenue") > 0,
                safe_divide("holiday_revenue", "baseline_revenue"),
            ),
        )
    )


def expand_special_days(custom_holidays: DataFrame, period: Period) -> DataFrame:
    """Expand annual holidays to one row per date in the period, keeping the name that sorts first for each date."""
    holiday_names = (
        custom_holidays.dropna()
        .groupBy("month_number", "day_of_month")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
    calendar = days(custom_holidays.sparkSession, period)
    date_parts = calendar.withColumns(
        {"month_number": month("date"), "day_of_month": dayofmonth("date")}
    )
    return date_parts.join(holiday_names, ["month_number", "day_of_month"]).select(
        "date", "holiday_name"
    )


def summarize_special_days(sales: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Aggregate the sales report measures for each custom holiday, filling dates without sales with 0."""
    daily_totals = sales.groupBy(col("transaction_date").alias("date")).agg(
        *sales_measures()
    )
    return holiday_dates.join(daily_totals, "date", "left").fillna(0, SUMMARY_MEASURES)


def run_holiday_uplift(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Compare each location's revenue on national holidays with the same weekday in the surrounding weeks."""
    return with_double_amounts(
        compute_holiday_uplift(read_period_sales(spark, data_dir, period), period)
    )


def run_custom_holiday_summary(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Report sales on the chain's custom holidays, using a supplied list instead of the national holidays."""
    holiday_dates = expand_special_days(read_feast_days(spark, data_dir), period)
    return with_double_amounts(
        summarize_special_days(
            read_period_sales(spark, data_dir, period), holiday_dates
        )
    )
