"""Deduplicate records that are resent within a time window, so that they are not counted twice.

A dropped duplicate still resets the window, which ``dropDuplicatesWithinWatermark`` does not support. Instead, time is
split into buckets one window long. Only the first occurrence in a bucket can be kept, and it is dropped too if the last
occurrence before the bucket is within the window. Records that later batches can still match are kept in a state table.
Spark's state store would first have to load every record of a batch, regardless of its age.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    lag,
    lit,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.columns import SALE_COLUMNS
from tillhouse.functions.categories import is_present
from tillhouse.functions.dates import as_instant
from tillhouse.operators.bloom import BloomFilter
from tillhouse.sources.scratch import materialize_and_measure
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.runtime import AVAILABLE_NOW, REPLAY_BATCHES, History, Trigger

DEDUPLICATED_RECORDS = Table(
    "bronze",
    "first_sendings",
    "Raw records without recent repeats",
    partition_by=BY_BATCH,
)
DEDUP_STATE = Table(
    "bronze",
    "recent_sendings",
    "When the records that can still be repeated were last sent",
)

DEDUP_WINDOW = timedelta(days=14)

_TIME = "ingest_datetime"
_COLUMNS = [*SALE_COLUMNS, _TIME]


def _time_bucket(time: Column, bucket_size: timedelta = DEDUP_WINDOW) -> Column:
    return floor(unix_seconds(as_instant(time)) / int(bucket_size.total_seconds()))


def _earliest_open_bucket() -> Column:
    """Return an aggregate expression for the earliest time bucket that can still receive records."""
    return _time_bucket(F.max(_TIME) - expr(f"INTERVAL {runtime.CLOCK_SLACK}"))


def first_sendings(
    records: DataFrame,
    dedup_window: timedelta = DEDUP_WINDOW,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Drop records preceded within ``dedup_window`` by an identical record in the batch or in ``earlier``.

    Most records are unique, so hashes are counted first and only candidate duplicates are shuffled and fully compared.
    Records without a valid transaction ID are always kept.
    """
    time = col(_TIME)
    has_id = is_present(col("transaction_id"))
    is_new = col("is_new")
    events = records.filter(has_id).select(*_COLUMNS, lit(True).alias("is_new"))
    if earlier is not None:
        events = events.union(earlier.select(*_COLUMNS, lit(False)))
    events = events.withColumn("digest", xxhash64(*SALE_COLUMNS))
    duplicate_hashes = (
        events.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicate_hashes, metrics = materialize_and_measure(
        duplicate_hashes, size=count("*")
    )
    candidates, unique = BloomFilter(
        duplicate_hashes, ["digest"], metrics["size"]
    ).split(events)

    buckets = candidates.groupBy(
        *SALE_COLUMNS, _time_bucket(time, dedup_window).alias("span")
    ).agg(
        F.min(time).alias(_TIME),
        F.max(time).alias("last_sent"),
        bool_and(is_new).alias("is_new"),
    )
    previous_time = lag("last_sent").over(
        Window.partitionBy(*SALE_COLUMNS).orderBy("span")
    )
    flagged = buckets.withColumn(
        "is_repeat", (time - previous_time <= lit(dedup_window)).eqNullSafe(True)
    )
    deduped = (
        unique.filter(is_new)
        .select(_COLUMNS)
        .union(flagged.filter(is_new & ~col("is_repeat")).select(_COLUMNS))
    )
    return deduped.union(records.filter(~has_id).select(_COLUMNS))


def start_dedupe(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Deduplicate a stream ordered by ingest time, appending each retained record in the batch it arrived in.

    Records in a time bucket closed by an earlier batch can no longer be checked. They are dropped and counted as late.
    """
    append = runtime.appender(warehouse, DEDUPLICATED_RECORDS)
    late_counts = {}
    has_id = is_present(col("transaction_id"))
    bucket = _time_bucket(col(_TIME))

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        next_batch_id = warehouse.next_batch(DEDUP_STATE)
        # The state is committed last, so any batch it covers has already been appended.
        if batch_id < next_batch_id:
            return
        state = (
            warehouse.read(DEDUP_STATE)
            if next_batch_id
            else batch.select(_COLUMNS).limit(0)
        )
        [state_open_bucket] = state.agg(_earliest_open_bucket()).first()
        is_late = has_id & (bucket < lit(state_open_bucket).cast("long")).eqNullSafe(
            True
        )
        batch_open_bucket, late_counts[batch_id] = (
            batch.filter(has_id).agg(_earliest_open_bucket(), count_if(is_late)).first()
        )
        on_time_records = batch.filter(~is_late).select(_COLUMNS)
        append(first_sendings(on_time_records, earlier=state), batch_id)

        min_retained_bucket = (
            greatest(lit(state_open_bucket), lit(batch_open_bucket)).cast("long") - 1
        )
        retained_records = (
            on_time_records.filter(has_id)
            .union(state)
            .filter(bucket >= min_retained_bucket)
        )
        new_state = retained_records.groupBy(*SALE_COLUMNS, bucket).agg(
            F.max(_TIME).alias(_TIME)
        )
        warehouse.replace(DEDUP_STATE, new_state.select(_COLUMNS), batch_id)

    return [
        runtime.start_stream(
            warehouse,
            DEDUPLICATED_RECORDS,
            records,
            deduplicate_batch,
            trigger,
            too_late=late_counts,
        )
    ]


def run_stream_dedupe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Deduplicate a stream of raw records, dropping those resent within two weeks."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse, start_dedupe, History.of_records(spark, data_dir), batches=batches
    )
    return warehouse.read(DEDUPLICATED_RECORDS).drop(BATCH_COLUMN)
