"""Steps that build the star schema and the sales report from clean sales."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillhouse.columns import with_double_amounts
from tillhouse.functions import dates
from tillhouse.functions.keys import date_key, surrogate_key
from tillhouse.operators.joins import lookup
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.gold import SUMMARY_KEYS, fact_sales, sales_measures
from tillhouse.plans.layers.silver import clean_sales, standardize
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_records


def _summarize_sale_days(
    spark: SparkSession,
    data_dir: str,
    get_attributes: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Count records per sale date and add the given date attributes. Includes dates outside the calendar dimension."""
    grouped_by_date = standardize(read_records(spark, data_dir)).groupBy(
        col("transaction_date").alias("date")
    )
    return grouped_by_date.agg(count("*").alias("records")).withColumns(
        dict(get_attributes(col("date")))
    )


def run_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the date key of each sale date."""
    return _summarize_sale_days(
        spark, data_dir, lambda day: {"date_key": date_key(day)}
    )


def run_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the year, month, quarter, ISO week and day numbers of each sale date."""
    return _summarize_sale_days(spark, data_dir, dates.date_parts)


def run_date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the weekday and month names of each sale date."""
    return _summarize_sale_days(spark, data_dir, dates.date_names)


def run_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the month and quarter labels of each sale date."""
    return _summarize_sale_days(spark, data_dir, dates.period_labels)


def run_weekend_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which sale dates fall on a weekend."""
    return _summarize_sale_days(spark, data_dir, dates.weekend_flags)


def run_fixed_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which sale dates are national holidays."""
    return _summarize_sale_days(spark, data_dir, dates.holiday_flags)


def run_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the surrogate key of every item and location, including those dropped by cleaning, for reverse lookups."""
    dimension_values = standardize(read_records(spark, data_dir)).unpivot(
        [], ["item", "location"], "dimension", "name"
    )
    return dimension_values.distinct().withColumn("key", surrogate_key("name"))


def run_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct combinations of location and payment method, to spot inconsistent spellings."""
    return (
        standardize(read_records(spark, data_dir))
        .select("location", "payment_method")
        .distinct()
    )


def run_inner_calendar_join(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """List the fact rows included in the report, with their grouping keys from the calendar dimension."""
    facts = fact_sales(clean_sales(read_records(spark, data_dir))).drop(
        "item_key", "location_key"
    )
    calendar = dim_calendar(spark, period).select("date_key", *SUMMARY_KEYS)
    return with_double_amounts(
        lookup(facts, calendar, ["date_key"]).dropna(subset="year")
    )


def run_group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fact rows into the daily totals that the report rolls up."""
    daily_totals = (
        fact_sales(clean_sales(read_records(spark, data_dir)))
        .groupBy("date_key")
        .agg(*sales_measures())
    )
    return with_double_amounts(daily_totals.drop("total_transactions"))


def run_group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows and transactions per day. The difference is the number of sales without a transaction id."""
    grouped_by_date = fact_sales(clean_sales(read_records(spark, data_dir))).groupBy(
        "date_key"
    )
    return grouped_by_date.agg(count("*").alias("facts"), *sales_measures()).select(
        "date_key", "facts", "total_transactions"
    )
