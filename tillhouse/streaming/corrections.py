"""Process a stream of back-office corrections: maintain each sale's latest state and match corrections to sales."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.categories import is_present
from tillhouse.functions.dates import local_time
from tillhouse.operators.joins import semi_join
from tillhouse.operators.running import count_in_ranges
from tillhouse.plans.upkeep.corrections import (
    LATEST_CORRECTIONS,
    is_valid_correction,
    track_corrections,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.runtime import AVAILABLE_NOW, REPLAY_BATCHES, History, Trigger

SETTLED_MATCHES = Table(
    "silver",
    "settled_matches",
    "Corrections whose matching records are final",
    partition_by=BY_BATCH,
)
MATCH_BACKLOG = Table(
    "silver",
    "match_backlog",
    "Recent corrections and record ids",
    partition_by=BY_BATCH,
)
MATCH_CLOCKS = Table(
    "silver",
    "match_clocks",
    "The latest record and correction of each batch in the backlog",
)

# A correction matches records with the same transaction ID ingested from LOOK_BACK before it to LOOK_AHEAD after it.
LOOK_BACK = timedelta(days=30)
LOOK_AHEAD = timedelta(days=7)

_MESSAGE_COLUMNS = ["correction_id", "transaction_id", "change_kind", "time"]


def start_corrections(
    warehouse: Warehouse, corrections: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Merge each batch into the table of latest corrections, and quarantine the invalid ones."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        track_corrections(warehouse, batch_id, batch)

    return [
        runtime.start_stream(
            warehouse, LATEST_CORRECTIONS.table, corrections, merge_batch, trigger
        )
    ]


def _join_corrections_to_records(backlog: DataFrame, condition: Column) -> DataFrame:
    """Return the backlog corrections satisfying ``condition``, with their current match count and first ingest time."""
    time = col("time")
    is_record = col("correction_id").isNull()
    corrections = materialize(
        backlog.filter(~is_record & condition).select(_MESSAGE_COLUMNS).distinct()
    )
    candidate_records = semi_join(
        backlog.filter(is_record), corrections.select("transaction_id").distinct()
    )
    record_counts = candidate_records.groupBy("transaction_id", "time").agg(
        F.sum("copies").alias("copies")
    )
    bounds = (time - lit(LOOK_BACK)).alias("low"), (time + lit(LOOK_AHEAD)).alias(
        "high"
    )
    ranges = corrections.select(
        *_MESSAGE_COLUMNS[:-1], time.alias("received_at"), *bounds
    )
    column_renames = {"matches": "matched_records", "first_match": "first_ingest"}
    return count_in_ranges(ranges, record_counts, "transaction_id").withColumnsRenamed(
        column_renames
    )


def _finalization_watermark(clocks: DataFrame | None) -> Column:
    """Return the time before which corrections are final: no matching record or redelivery can still arrive."""
    record_ts, correction_ts = (
        (None, None)
        if clocks is None
        else clocks.agg(F.max("records"), F.max("corrections")).first()
    )
    return local_time(
        min(record_ts - LOOK_AHEAD, correction_ts)
        if record_ts and correction_ts
        else datetime.min + LOOK_BACK
    )


def _match_batch(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, clocks: DataFrame | None
) -> DataFrame:
    """Append the batch to the backlog, write newly finalized matches, and return the updated high-water marks."""
    time = col("time")
    is_record = col("correction_id").isNull()
    is_new = col(BATCH_COLUMN) == batch_id
    warehouse.append(MATCH_BACKLOG, batch_id, batch)
    backlog = warehouse.read(MATCH_BACKLOG)
    max_times = F.max(when(is_record, time)).alias("records"), F.max(
        when(~is_record, time)
    ).alias("corrections")
    batch_max_times = backlog.filter(is_new).groupBy(BATCH_COLUMN).agg(*max_times)
    high_water_marks = (
        batch_max_times if clocks is None else clocks.unionByName(batch_max_times)
    )

    previous_watermark = _finalization_watermark(clocks)
    watermark = _finalization_watermark(high_water_marks)
    is_newly_final = (time < watermark) & ((time >= previous_watermark) | is_new)
    warehouse.append(
        SETTLED_MATCHES, batch_id, _join_corrections_to_records(backlog, is_newly_final)
    )
    return high_water_marks.filter(
        greatest("records", "corrections") >= watermark - lit(LOOK_BACK)
    )


def _drop_expired_partitions(warehouse: Warehouse) -> None:
    active_batch_ids = {
        row[BATCH_COLUMN] for row in warehouse.read(MATCH_CLOCKS).collect()
    }
    if (
        expired_batch_ids := set(map(int, warehouse.partition_values(MATCH_BACKLOG)))
        - active_batch_ids
    ):
        warehouse.replace_partitions(
            MATCH_BACKLOG, warehouse.read(MATCH_BACKLOG).limit(0), expired_batch_ids
        )


def start_matching(
    warehouse: Warehouse,
    records: DataFrame,
    corrections: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Count the recent records matching each correction. Each stream must be in arrival order, but either may lag.

    A stream-stream join would emit every pair for a hot key with many corrections and duplicate records, so matches
    are counted from an append-only backlog table instead. A batch is evicted from the backlog once both streams have
    advanced past its matching window.
    """
    record_events = records.filter(is_present(col("transaction_id"))).select(
        "transaction_id",
        col("ingest_datetime").alias("time"),
        lit(1).cast("long").alias("copies"),
    )
    correction_events = (
        corrections.filter(is_valid_correction())
        .withColumnRenamed("received_at", "time")
        .select(_MESSAGE_COLUMNS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.merge(
            MATCH_CLOCKS, batch_id, partial(_match_batch, warehouse, batch, batch_id)
        )
        _drop_expired_partitions(warehouse)

    events = correction_events.unionByName(record_events, allowMissingColumns=True)
    return [
        runtime.start_stream(warehouse, MATCH_BACKLOG, events, process_batch, trigger)
    ]


def get_current_matches(warehouse: Warehouse) -> DataFrame:
    """Return the finalized matches together with the provisional matches of pending corrections."""
    # Exclude batches that appended rows but stopped before committing to MATCH_CLOCKS.
    is_committed = col(BATCH_COLUMN) < warehouse.next_batch(MATCH_CLOCKS)
    is_pending = col("time") >= _finalization_watermark(warehouse.read(MATCH_CLOCKS))
    pending_matches = _join_corrections_to_records(
        warehouse.read(MATCH_BACKLOG).filter(is_committed), is_pending
    )
    return (
        warehouse.read(SETTLED_MATCHES)
        .filter(is_committed)
        .drop(BATCH_COLUMN)
        .unionByName(pending_matches)
    )


def run_stream_apply_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Maintain each sale's latest corrected state from a stream of out-of-order, redelivered upserts and voids."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse,
        start_corrections,
        History.of_corrections(spark, data_dir),
        batches=batches,
    )
    return LATEST_CORRECTIONS.current(warehouse).drop("received_at")


def run_stream_match_corrections(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream corrections and records and match them by transaction ID and time. Unmatched corrections have count 0."""
    warehouse = runtime.replay_target(spark, warehouse)
    histories = History.of_records(spark, data_dir), History.of_corrections(
        spark, data_dir
    )
    runtime.replay(warehouse, start_matching, *histories, batches=batches)
    return get_current_matches(warehouse)
