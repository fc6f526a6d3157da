"""Partition and compact the raw table into files of a target size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_name,
    length,
    lit,
    to_date,
)

from tillhouse.columns import SALE_COLUMNS
from tillhouse.functions.dates import month_start
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import create_scratch_path, generate_work_path
from tillhouse.sources.sizing import TARGET_FILE_BYTES, compact, write_sized
from tillhouse.sources.warehouse import Table, Warehouse

RECORDS_BY_MONTH = Table(
    "bronze",
    "records_by_month",
    "Raw records, in even files",
    partition_by=("ingest_month",),
)

# Clustering records by upload improves compression and lets readers skip row groups by ingest time.
_RECORD_ORDER = ("ingest_datetime", "file_name")


def write_monthly_partitions(
    warehouse: Warehouse, raw_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write raw records read from Parquet, partitioned by ingest month, in files of about ``target_bytes``."""
    records_df = raw_df.withColumn("ingest_month", month_start("ingest_datetime"))
    return warehouse.replace_files(
        RECORDS_BY_MONTH,
        records_df.schema,
        lambda output_dir: write_sized(
            records_df, output_dir, target_bytes, "ingest_month", _RECORD_ORDER
        ),
    )


def compute_monthly_stats(table_df: DataFrame) -> DataFrame:
    """Count the records, nulls, characters and data files per ingest month in the stored table."""
    null_count = sum(col(name).isNull().cast("long") for name in SALE_COLUMNS)
    char_count = sum(
        coalesce(length(name).cast("long"), lit(0)) for name in SALE_COLUMNS
    )
    metrics = {
        "records": count("*"),
        "null_values": F.sum(null_count),
        "characters": F.sum(char_count),
    }
    by_file = table_df.withColumn("data_file", input_file_name()).groupBy(
        "ingest_month", "data_file"
    )
    file_stats_df = by_file.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    totals = (F.sum(name).alias(name) for name in metrics)
    return file_stats_df.groupBy("ingest_month").agg(
        *totals, count("*").alias("data_files")
    )


def write_daily_files(raw_df: DataFrame, landing_dir: str) -> None:
    """Append records to a landing directory partitioned by ingest date."""
    records_df = raw_df.withColumn("ingest_date", to_date("ingest_datetime"))
    records_df.hint("rebalance", "ingest_date").write.mode("append").partitionBy(
        "ingest_date"
    ).parquet(landing_dir)


def run_sized_write(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the raw records in evenly sized files, partitioned by ingest month, and return monthly statistics."""
    warehouse = warehouse or Warehouse.create(spark)
    return compute_monthly_stats(
        write_monthly_partitions(warehouse, read_records(spark, data_dir), target_bytes)
    )


def run_compact_files(
    spark: SparkSession, data_dir: str, target_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Write the raw records to daily partitions, compact them into a new directory, and return the compacted rows."""
    raw_df = read_records(spark, data_dir)
    if raw_df.isEmpty():
        return raw_df
    daily_dir = create_scratch_path(spark)
    compacted_dir = generate_work_path(spark, "compacted")
    write_daily_files(raw_df, daily_dir)
    compact(
        spark,
        daily_dir,
        compacted_dir,
        target_bytes,
        drop=["ingest_date"],
        order_by=_RECORD_ORDER,
    )
    return spark.read.schema(raw_df.schema).parquet(compacted_dir)
