"""The calendar dimension: one row per day, with date attributes and holidays."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from tillhouse.functions import dates
from tillhouse.functions.keys import date_key
from tillhouse.plans.intake.run_settings import filter_valid_runs
from tillhouse.settings import REPORT_PERIOD, RUN_TIME, Period
from tillhouse.sources.datasets import read_refresh_runs
from tillhouse.sources.warehouse import Table, Warehouse

DIM_CALENDAR = Table(
    "silver",
    "dim_calendar",
    "One row per day, with date attributes and national holidays",
)

CALENDAR_COLUMNS = [
    "date",
    "date_key",
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "day_of_week_abbr",
    "month_name",
    "month_year",
    "quarter",
    "quarter_year",
    "week_of_year",
    "day_of_year",
    "is_weekday",
    "is_weekend",
    "is_holiday",
    "holiday_name",
    "silver_processed_timestamp",
]

_DAYS_PER_TASK = 100_000


def days(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per ``date`` in the period."""
    offsets_df = spark.range(
        len(period), numPartitions=1 + len(period) // _DAYS_PER_TASK
    )
    return offsets_df.select(
        date_add(lit(period.start), col("id").cast("int")).alias("date")
    )


def dim_calendar(
    spark: SparkSession,
    period: Period,
    at: datetime | None = None,
    holidays: dates.Holidays = dates.NATIONAL_HOLIDAYS,
) -> DataFrame:
    """Build the calendar for a period. Spark knows its exact size and auto-broadcasts it if within the threshold."""
    date_col = col("date")
    attributes = {
        "date_key": date_key(date_col),
        **dates.date_parts(date_col),
        **dates.date_names(date_col),
        **dates.period_labels(date_col),
        **dates.weekend_flags(date_col),
        **dates.holiday_flags(date_col, holidays),
        "silver_processed_timestamp": dates.audit_timestamp(at),
    }
    return days(spark, period).withColumns(attributes).select(CALENDAR_COLUMNS)


def get_requested_period(runs_df: DataFrame) -> Period | None:
    """Return the shortest period that covers all valid refresh requests, or None if there are none."""
    start, end = (
        filter_valid_runs(runs_df).agg(F.min("start_day"), F.max("end_day")).first()
    )
    return None if start is None else Period(start, end)


def run_dim_calendar(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Write a calendar that spans all valid refresh requests, or an empty one if there are none."""
    warehouse = warehouse or Warehouse.create(spark)
    period = get_requested_period(read_refresh_runs(spark, data_dir))
    calendar_df = (
        dim_calendar(spark, period, at)
        if period
        else dim_calendar(spark, REPORT_PERIOD, at).limit(0)
    )
    return warehouse.replace(DIM_CALENDAR, calendar_df)
