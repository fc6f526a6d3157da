"""A denormalized CSV extract of the star schema, for dashboard tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.columns import with_double_amounts
from tillhouse.operators.joins import lookup
from tillhouse.plans.layers import gold
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.silver import read_period_sales
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.exports import export_csv
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Table, Warehouse

SALES_EXTRACT = Table(
    "gold",
    "sales_extract",
    "One row per sale, with names and dates",
    partition_by=("year", "month"),
    file_format="csv",
)

_DAY_COLUMNS = ["date", "year", "month", "day_of_week", "is_holiday"]


def denormalize_star_schema(
    facts: DataFrame, items: DataFrame, locations: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return facts within the calendar range, replacing dimension keys with names and dates without join fan-out."""
    with_dates = lookup(
        facts, calendar.select("date_key", *_DAY_COLUMNS), ["date_key"]
    ).dropna(subset="date")
    with_items = lookup(with_dates, gold.deduplicate_items(items), ["item_key"]).drop(
        "date_key", "item_key"
    )
    with_locations = lookup(with_items, locations, ["location_key"], costly=True)
    return with_locations.select(
        "transaction_id", "item", "location", *_DAY_COLUMNS, "quantity", "total_spent"
    )


def run_bi_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Export the denormalized star schema as CSV partitioned by year and month, then read it back and return it."""
    sales = read_period_sales(spark, data_dir, period)
    clean = materialize(
        sales.drop(
            "payment_method", "bronze_ingest_datetime", "silver_processed_timestamp"
        )
    )
    tables = (
        gold.fact_sales(clean),
        gold.dim_item(clean),
        gold.dim_location(clean),
        dim_calendar(spark, period),
    )
    return with_double_amounts(
        export_csv(
            warehouse or Warehouse.create(spark),
            SALES_EXTRACT,
            denormalize_star_schema(*tables),
        )
    )
