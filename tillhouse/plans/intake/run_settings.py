"""Validate user-supplied refresh settings. They are treated strictly as data and are never executed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, datediff, lit, nullif, trim, when

from tillhouse.functions.keys import date_key
from tillhouse.functions.parsing import parse_date
from tillhouse.operators.expansion import replicate_rows
from tillhouse.sources.datasets import read_refresh_runs


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add the parsed date range, the first validation error as ``status``, and the number of days in each valid run."""
    start, end = col("start_day"), col("end_day")
    status = (
        when(nullif(trim("source_path_sales"), lit("")).isNull(), "missing_path")
        .when(start.isNull(), "bad_start")
        .when(end.isNull(), "bad_end")
        .when(start > end, "reversed")
        .otherwise("valid")
    )
    return (
        runs.withColumns(
            {
                "start_day": parse_date(col("start_date")),
                "end_day": parse_date(col("end_date")),
            }
        )
        .withColumn("status", status)
        .withColumn(
            "calendar_days", when(col("status") == "valid", datediff(end, start) + 1)
        )
    )


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that have a source path and parseable dates, with the start on or before the end."""
    return validate_runs(runs).filter(col("status") == "valid")


def date_spine(ranges: DataFrame, key: str = "run_id") -> DataFrame:
    """Expand each range into one row per day from ``start_day`` to ``end_day`` inclusive, numbered from 1."""
    bounds = ranges.select(key, "start_day", "end_day")
    expanded = replicate_rows(
        bounds, datediff("end_day", "start_day") + 1, "day_number", chunk=2_000
    )
    day_number = col("day_number").cast("int")
    day = date_add("start_day", day_number - 1)
    return expanded.select(
        key,
        day.alias("date"),
        date_key(day).alias("date_key"),
        day_number.alias("day_number"),
    )


def run_validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each refresh request has a source path and a valid date range."""
    runs = validate_runs(read_refresh_runs(spark, data_dir))
    return runs.select("run_id", "status", "start_day", "end_day", "calendar_days")


def run_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the date range of every valid refresh request into one row per day."""
    return date_spine(filter_valid_runs(read_refresh_runs(spark, data_dir)))
