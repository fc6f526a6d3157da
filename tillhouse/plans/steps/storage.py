"""Steps that read files and write tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillhouse.columns import (
    RECORD_COLUMNS,
    SALE_COLUMNS,
    SALE_HEADERS,
    with_double_amounts,
)
from tillhouse.functions.dates import local_time
from tillhouse.operators.changes import snapshot_times
from tillhouse.plans.layers import gold, silver
from tillhouse.plans.layers.bronze import HEADERS, RAW_SALES, as_records
from tillhouse.plans.upkeep.change_feeds import get_last_refresh_changes
from tillhouse.settings import RUN_TIME
from tillhouse.sources.archive import archived_name, unpack
from tillhouse.sources.csv_files import CORRUPT_RECORD, CsvFolder
from tillhouse.sources.datasets import read_deliveries, read_records, read_snapshots
from tillhouse.sources.warehouse import Warehouse


def _scan_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = unpack(read_deliveries(spark, data_dir))
    records = as_records(CsvFolder(spark, folder).records(HEADERS))
    return records.withColumn("file_name", archived_name(col("file_name"), folder))


def run_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale columns from a folder of delivered CSV files, without writing any tables."""
    return _scan_delivered_files(spark, data_dir).select(SALE_COLUMNS)


def run_csv_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how malformed CSV rows are parsed: short rows are padded with nulls and long rows are truncated."""
    return (
        _scan_delivered_files(spark, data_dir)
        .filter(col(CORRUPT_RECORD).isNotNull())
        .select(CORRUPT_RECORD, *SALE_COLUMNS)
    )


def run_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed records per source file."""
    grouped_by_file = _scan_delivered_files(spark, data_dir).groupBy("file_name")
    return grouped_by_file.agg(
        count("*").alias("records"), count(CORRUPT_RECORD).alias("corrupt_records")
    )


def run_audit_timestamp(
    spark: SparkSession, data_dir: str, processed_at: datetime = RUN_TIME
) -> DataFrame:
    """Count clean sales by their audit timestamps: ingest time and processing time."""
    clean_df = silver.clean_sales(read_records(spark, data_dir), at=processed_at)
    return clean_df.groupBy("bronze_ingest_datetime", "silver_processed_timestamp").agg(
        count("*").alias("sales")
    )


def run_project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the raw record columns to match the bronze table schema."""
    return (
        read_records(spark, data_dir)
        .select(RECORD_COLUMNS)
        .withColumnsRenamed(SALE_HEADERS)
    )


def run_raw_column_names(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the raw records to the bronze table, with column names that contain spaces, and read them back."""
    return (warehouse or Warehouse.create(spark)).replace(
        RAW_SALES, run_project_rename(spark, data_dir)
    )


def run_table_scan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the stored bronze table by name and compute master prices from it, as a refresh does."""
    warehouse = warehouse or Warehouse.create(spark)
    run_raw_column_names(spark, data_dir, warehouse)
    return with_double_amounts(
        silver.item_prices(as_records(warehouse.read(RAW_SALES)))
    )


def run_materialize(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each snapshot's master prices in order. A refresh overwrites the table, so only the latest remain."""
    warehouse = warehouse or Warehouse.create(spark)
    for snapshot in _split_snapshots(read_snapshots(spark, data_dir)):
        warehouse.replace(silver.ITEM_PRICES, silver.item_prices(snapshot))
    return with_double_amounts(warehouse.read(silver.ITEM_PRICES))


def run_change_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the silver table from each snapshot in order and return the change feed of the last refresh."""
    warehouse = warehouse or Warehouse.create(spark)
    for snapshot in _split_snapshots(read_snapshots(spark, data_dir)):
        warehouse.replace(silver.CLEAN_SALES, silver.clean_sales(snapshot))
    return with_double_amounts(get_last_refresh_changes(warehouse, silver.CLEAN_SALES))


def run_table_metadata(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write one table per layer and report each table's tags, row count and whether it has a comment."""
    warehouse = warehouse or Warehouse.create(spark)
    raw_df = as_records(run_raw_column_names(spark, data_dir, warehouse))
    clean_df = warehouse.replace(silver.CLEAN_SALES, silver.clean_sales(raw_df))
    warehouse.replace(gold.DIM_LOCATION, gold.dim_location(clean_df))
    metadata_dfs = []
    for table in (RAW_SALES, silver.CLEAN_SALES, gold.DIM_LOCATION):
        tags = warehouse.tags(table)
        metadata = {
            "table_name": table.name,
            "has_comment": bool(warehouse.comment(table)),
        }
        metadata |= {
            tag: tags.get(tag, "") for tag in ("quality", "layer", "source_format")
        }
        literals = (lit(value).alias(name) for name, value in metadata.items())
        metadata_dfs.append(
            warehouse.read(table).agg(*literals, count("*").alias("row_count"))
        )
    return reduce(DataFrame.unionByName, metadata_dfs)


def _split_snapshots(snapshots: DataFrame) -> list[DataFrame]:
    timestamps = snapshot_times(snapshots, "ingest_datetime")
    return [
        snapshots.filter(col("ingest_datetime") == local_time(timestamp))
        for timestamp in timestamps
    ] or [snapshots]
