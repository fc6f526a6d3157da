"""Monitor ingestion for source folders with invalid records and for inactive stores."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lead, lit, window
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.amounts import safe_divide
from tillhouse.functions.categories import UNKNOWN, normalize_category
from tillhouse.functions.dates import as_instant, epoch_seconds, local_time, utc_date
from tillhouse.plans.quality.profiling import get_parent_folder, has_invalid_fields
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.runtime import AVAILABLE_NOW, REPLAY_BATCHES, History, Trigger

QUALITY_ALERTS = Table(
    "gold",
    "damage_alerts",
    "Folders that sent too many damaged records",
    partition_by=BY_BATCH,
)
PENDING_ALERTS = Table(
    "gold",
    "pending_alerts",
    "Windows that are over the damage limit but have not ended",
)
ACTIVITY_SESSIONS = Table(
    "silver",
    "active_spans",
    "Spans of time in which a location's records kept arriving",
)
INACTIVITY_GAPS = Table(
    "gold",
    "silences",
    "Times when nothing arrived from a store; open while resumed_at is null",
)

ALERT_WINDOW_DAYS = 3
ALERT_MIN_RECORDS = 5
ALERT_THRESHOLD_PERCENT = 30
INACTIVITY_THRESHOLD = timedelta(hours=72)


def _build_alerts(windows: DataFrame) -> DataFrame:
    total = col("records")
    invalid = col("damaged")
    return windows.filter(
        (total >= ALERT_MIN_RECORDS) & (invalid * 100 > total * ALERT_THRESHOLD_PERCENT)
    ).select(
        "folder",
        utc_date(col("window.start")).alias("window_start"),
        total,
        invalid,
        safe_divide(invalid, total).alias("damage_rate"),
    )


def start_damage_alerts(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Emit one alert when a three-day window closes with too many invalid records. Input must be in ingest order."""
    windows = (
        records.select(
            get_parent_folder(col("file_name")).alias("folder"),
            as_instant(col("ingest_datetime")).alias("instant"),
            has_invalid_fields().cast("int").alias("damaged"),
        )
        .withWatermark("instant", runtime.CLOCK_SLACK)
        .groupBy(window("instant", f"{ALERT_WINDOW_DAYS} days", "1 day"), "folder")
        .agg(count("*").alias("records"), F.sum("damaged").alias("damaged"))
    )
    return [
        runtime.append_stream(
            warehouse, QUALITY_ALERTS, _build_alerts(windows), trigger
        )
    ]


def publish_alerts(warehouse: Warehouse) -> DataFrame:
    """Write pending alerts for the stopped stream's open windows, and return them with the finalized alerts."""
    state = runtime.open_windows(warehouse, QUALITY_ALERTS)
    open_windows = state.withColumnsRenamed({"count": "records", "sum": "damaged"})
    pending_alerts = warehouse.replace(PENDING_ALERTS, _build_alerts(open_windows))
    return warehouse.read(QUALITY_ALERTS).drop(BATCH_COLUMN).unionByName(pending_alerts)


def _update_activity_sessions(
    records: DataFrame, stored: DataFrame | None
) -> DataFrame:
    """Merge records into each location's sessions. A gap longer than ``INACTIVITY_THRESHOLD`` starts a new session.

    Such a gap cannot fit in a threshold-sized time bucket, so each bucket is pre-aggregated to its min and max time.
    """
    time = col("ingest_datetime")
    first = col("first")
    last = col("last")
    bucket = floor(epoch_seconds(time) / int(INACTIVITY_THRESHOLD.total_seconds()))
    location = normalize_category(col("location"), UNKNOWN).alias("location")
    intervals = records.groupBy(location, bucket).agg(
        F.min(time).alias("first"), F.max(time).alias("last")
    )
    intervals = intervals.select("location", first, last)
    if stored is not None:
        intervals = intervals.unionByName(stored)
    location_window = Window.partitionBy("location").orderBy(first, last)
    previous_max_end = F.max(last).over(
        location_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "resumes", first - previous_max_end > lit(INACTIVITY_THRESHOLD)
        )
        .withColumn("span", count_if("resumes").over(location_window))
        .groupBy("location", "span")
        .agg(F.min(first).alias("first"), F.max(last).alias("last"))
        .drop("span")
    )


def _find_inactivity_gaps(sessions: DataFrame) -> DataFrame:
    """Return the inactivity gaps after sessions, as of the latest record, even if that record has no location."""
    as_of = sessions.agg(F.max("last")).first()[0]
    next_session_start = lead("first").over(
        Window.partitionBy("location").orderBy("first")
    )
    gaps = sessions.filter(col("location") != UNKNOWN).select(
        "location",
        col("last").alias("silent_since"),
        next_session_start.alias("resumed_at"),
    )
    return (
        gaps.filter(col("silent_since") < local_time(as_of - INACTIVITY_THRESHOLD))
        if as_of
        else gaps
    )


def start_silence_watch(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the inactivity gaps table: record a gap once it exceeds the threshold and close it when data resumes."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge(
            ACTIVITY_SESSIONS, batch_id, partial(_update_activity_sessions, batch)
        )
        warehouse.merge(
            INACTIVITY_GAPS,
            batch_id,
            lambda _: _find_inactivity_gaps(warehouse.read(ACTIVITY_SESSIONS)),
        )

    return [
        runtime.start_stream(
            warehouse,
            INACTIVITY_GAPS,
            records.select("location", "ingest_datetime"),
            process_batch,
            trigger,
        )
    ]


def run_stream_quality_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Raise an alert when over 30% of a source folder's records in a three-day window are invalid."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse,
        start_damage_alerts,
        History.of_records(spark, data_dir),
        batches=batches,
    )
    return publish_alerts(warehouse)


def run_stream_silent_stores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Detect stores that send no records for more than three days, and report when they resume."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse,
        start_silence_watch,
        History.of_records(spark, data_dir),
        batches=batches,
    )
    return warehouse.read(INACTIVITY_GAPS)
