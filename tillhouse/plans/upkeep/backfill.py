"""Partition the fact table by sale month and backfill selected months with late-arriving records."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.columns import with_double_amounts
from tillhouse.functions.dates import local_time, month_start
from tillhouse.plans.layers.gold import fact_sales
from tillhouse.plans.layers.silver import clean_sales
from tillhouse.sources.datasets import read_records
from tillhouse.sources.warehouse import Table, Warehouse

MONTHLY_FACTS = Table(
    "gold",
    "monthly_facts",
    "The fact table, divided by sale month",
    partition_by=("sale_month",),
)

BACKFILL_MONTHS = (date(2025, 5, 1), date(2025, 6, 1), date(2025, 7, 1))


def monthly_facts(raw_df: DataFrame) -> DataFrame:
    """Build fact rows from raw records, adding the first day of the month as the ``sale_month`` partition column."""
    return fact_sales(
        clean_sales(raw_df), month_start("transaction_date").alias("sale_month")
    )


def backfill(warehouse: Warehouse, raw_df: DataFrame, months: Sequence[date]) -> None:
    """Overwrite the partitions for ``months``, given as first-of-month dates. Other partitions are not rewritten."""
    if invalid_months := [month for month in months if month.day != 1]:
        raise ValueError(f"a month is named by its first day, not {invalid_months[0]}")
    backfill_df = monthly_facts(raw_df).filter(col("sale_month").isin(*months))
    warehouse.replace_partitions(
        MONTHLY_FACTS, backfill_df.hint("rebalance", "sale_month"), months
    )


def run_backfill_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    months: Sequence[date] = BACKFILL_MONTHS,
    initial_cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Load facts ingested before ``initial_cutoff``, backfill ``months`` from all records, and return monthly totals."""
    warehouse = warehouse or Warehouse.create(spark)
    raw_df = read_records(spark, data_dir)
    initial_df = raw_df.filter(col("ingest_datetime") < local_time(initial_cutoff))
    warehouse.replace(
        MONTHLY_FACTS, monthly_facts(initial_df).hint("rebalance", "sale_month")
    )
    backfill(warehouse, raw_df, months)
    totals = (
        warehouse.read(MONTHLY_FACTS)
        .groupBy("sale_month", col("sale_month").isin(*months).alias("rebuilt"))
        .agg(
            count("*").alias("facts"),
            F.sum("quantity").alias("items_sold"),
            F.sum("total_spent").alias("revenue"),
        )
    )
    return with_double_amounts(totals)
