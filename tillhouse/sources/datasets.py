"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.columns import SALE_COLUMNS, VALUE_COLUMNS

_SALE_FIELDS = ", ".join(f"{name} string" for name in SALE_COLUMNS)
_VALUE_FIELDS = ", ".join(f"{name} string" for name in VALUE_COLUMNS)

RECORD_SCHEMA = f"{_SALE_FIELDS}, file_name string, ingest_datetime timestamp_ntz"
CORRECTION_SCHEMA = (
    f"correction_id bigint, transaction_id string, change_kind string, {_VALUE_FIELDS}, "
    "changed_at timestamp_ntz, received_at timestamp_ntz"
)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # Infer the schema: with an explicit one, a missing column would be read as all nulls instead of raising an error.
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw point-of-sale records as strings, with their source file name and ingest time."""
    return _read(spark, data_dir, "pos_records")


def read_hub_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records from the high-volume roadside stores, each of which uploads to its own folder."""
    return _read(spark, data_dir, "hub_records")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files: file name, arrival time and full content."""
    return _read(spark, data_dir, "pos_files")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full snapshots of the raw table, each identified by its ingest time."""
    return _read(spark, data_dir, "pos_snapshots")


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read back-office upserts and voids, which are delivered at least once and may be out of order."""
    return _read(spark, data_dir, "pos_corrections")


def read_refresh_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-entered settings for refresh runs."""
    return _read(spark, data_dir, "refresh_runs")


def read_feast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of annual holidays specific to the chain."""
    return _read(spark, data_dir, "feast_days")
