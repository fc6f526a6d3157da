"""Finalize each store's daily revenue a week after the sale date, and quarantine late or future-dated records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    timestamp_seconds,
    to_date,
    unix_date,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.columns import RECORD_COLUMNS, with_double_amounts
from tillhouse.functions.dates import utc_date
from tillhouse.plans.layers.silver import get_dated_records
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.runtime import AVAILABLE_NOW, REPLAY_BATCHES, History, Trigger

FINALIZED_DAILY_REVENUE = Table(
    "gold",
    "closed_days",
    "Takings per location and day, final once written",
    partition_by=BY_BATCH,
)
PENDING_DAILY_REVENUE = Table(
    "gold", "open_days", "Takings so far of the days that can still receive records"
)
LATE_OR_FUTURE_RECORDS = Table(
    "silver", "untimely_records", "Late and future-dated records", partition_by=BY_BATCH
)

ALLOWED_LATENESS_DAYS = 7


def _select_daily_revenue(
    windows: DataFrame, records: Column, revenue: Column
) -> DataFrame:
    day = utc_date(col("window.start")).alias("transaction_date")
    return windows.select(
        "location", day, records.alias("records"), revenue.alias("revenue")
    )


def start_takings(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Aggregate daily revenue from records that arrive at most ``ALLOWED_LATENESS_DAYS`` after their sale date.

    Input must be in ingest order. Only on-time records advance the watermark, so a POS terminal whose clock is years
    ahead cannot close windows early.
    """
    sales = get_dated_records(records).filter(col("total_spent").isNotNull())
    sales_with_delay = sales.withColumn(
        "delay", datediff(to_date("ingest_datetime"), "transaction_date")
    )
    is_on_time = col("delay").between(0, ALLOWED_LATENESS_DAYS)
    windows = (
        sales_with_delay.filter(is_on_time)
        .withColumn(
            "day", timestamp_seconds(unix_date("transaction_date").cast("long") * 86400)
        )
        .withWatermark("day", f"{ALLOWED_LATENESS_DAYS} days")
        .groupBy(window("day", "1 day"), "location")
        .agg(count("*").alias("records"), F.sum("total_spent").alias("revenue"))
    )
    finalized_revenue = _select_daily_revenue(windows, col("records"), col("revenue"))
    late_or_future_records = sales_with_delay.filter(~is_on_time).select(
        *RECORD_COLUMNS, "delay"
    )
    return [
        runtime.append_stream(
            warehouse, FINALIZED_DAILY_REVENUE, finalized_revenue, trigger
        ),
        runtime.append_stream(
            warehouse, LATE_OR_FUTURE_RECORDS, late_or_future_records, trigger
        ),
    ]


def publish_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Write pending revenue for the stopped stream's open windows, and return it with the finalized revenue."""
    pending_revenue = _select_daily_revenue(
        runtime.open_windows(warehouse, FINALIZED_DAILY_REVENUE),
        col("count"),
        col("sum"),
    )
    return (
        warehouse.read(FINALIZED_DAILY_REVENUE)
        .drop(BATCH_COLUMN)
        .unionByName(warehouse.replace(PENDING_DAILY_REVENUE, pending_revenue))
    )


def run_stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Aggregate daily revenue per location from a stream of raw records, finalizing each day after a week."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse, start_takings, History.of_records(spark, data_dir), batches=batches
    )
    return with_double_amounts(publish_daily_revenue(warehouse))
