"""The gold layer: a star schema over the clean sales, and the sales report."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.columns import with_double_amounts
from tillhouse.functions.keys import date_key, surrogate_key
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.silver import clean_sales
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_records
from tillhouse.sources.warehouse import Table, Warehouse

DIM_ITEM = Table(
    "gold",
    "dim_item",
    "Items with every price they sold at; item_key repeats for an item with several",
)
DIM_LOCATION = Table("gold", "dim_location", "Locations that have a sale")
FACT_SALES = Table(
    "gold", "fact_sales", "One row per clean sale, keyed by item, location and date"
)
SALES_SUMMARY = Table(
    "gold",
    "sales_summary",
    "Items, revenue and transactions by year, month, weekday and holiday",
)

SUMMARY_KEYS = ["year", "month_name", "day_of_week", "is_holiday", "holiday_name"]
SUMMARY_MEASURES = ["total_items_sold", "total_revenue", "total_transactions"]


def dim_item(clean: DataFrame) -> DataFrame:
    """Build the item dimension from distinct (item, price) pairs.

    The surrogate key depends only on the item, so joining facts to this table causes fan-out. Join to the output of
    ``deduplicate_items`` instead.
    """
    return (
        clean.select("item", "price_per_unit")
        .distinct()
        .select("*", surrogate_key("item").alias("item_key"))
    )


def deduplicate_items(items_df: DataFrame) -> DataFrame:
    """Deduplicate the item dimension to one row per ``item_key``."""
    return items_df.select("item_key", "item").distinct()


def dim_location(clean: DataFrame) -> DataFrame:
    """Build the location dimension: distinct locations with their surrogate keys."""
    return (
        clean.select("location")
        .distinct()
        .select("*", surrogate_key("location").alias("location_key"))
    )


def fact_sales(clean: DataFrame, *others: Column) -> DataFrame:
    """Build the sales facts with item, location and date keys, plus the columns in ``others``. Needs no join or shuffle."""
    dimension_keys = {
        "item_key": surrogate_key("item"),
        "location_key": surrogate_key("location"),
        "date_key": date_key("transaction_date"),
    }
    return clean.withColumns(dimension_keys).select(
        "transaction_id", *dimension_keys, "quantity", "total_spent", *others
    )


def sales_measures() -> list[Column]:
    """Return the report's aggregates. Sales with a null ID are included in both sums but not the transaction count."""
    measures = [F.sum("quantity"), F.sum("total_spent"), count("transaction_id")]
    return [measure.alias(name) for measure, name in zip(measures, SUMMARY_MEASURES)]


def aggregate_by_report_group(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Roll up measures from ``date_key`` to the report's grouping keys. Dates outside the calendar are excluded."""
    measures = [
        F.sum(name).alias(name) for name in daily_df.columns if name != "date_key"
    ]
    return (
        daily_df.join(calendar_df.select("date_key", *SUMMARY_KEYS), "date_key")
        .groupBy(SUMMARY_KEYS)
        .agg(*measures)
    )


def sales_summary(facts_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Build the sales report. Facts are pre-aggregated to one row per day, so high-volume days do not skew the join."""
    return aggregate_by_report_group(
        facts_df.groupBy("date_key").agg(*sales_measures()), calendar_df
    )


def _build_and_store(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    result_df = transform(clean_sales(read_records(spark, data_dir)))
    return with_double_amounts(
        (warehouse or Warehouse.create(spark)).replace(table, result_df)
    )


def run_dim_item(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the item dimension."""
    return _build_and_store(spark, data_dir, warehouse, DIM_ITEM, dim_item)


def run_dim_location(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the location dimension."""
    return _build_and_store(spark, data_dir, warehouse, DIM_LOCATION, dim_location)


def run_fact_sales(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and store the fact table."""
    return _build_and_store(spark, data_dir, warehouse, FACT_SALES, fact_sales)


def run_sales_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Build and store the period's report of items, revenue and transactions from the raw records."""
    calendar_df = dim_calendar(spark, period)
    return _build_and_store(
        spark,
        data_dir,
        warehouse,
        SALES_SUMMARY,
        lambda df: sales_summary(fact_sales(df), calendar_df),
    )
