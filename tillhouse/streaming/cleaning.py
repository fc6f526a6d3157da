"""Incrementally update the silver table, master prices and sales report from records arriving in any order."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillhouse.columns import with_double_amounts
from tillhouse.functions.dates import local_time
from tillhouse.operators.expectations import expect_or_drop
from tillhouse.operators.joins import LookupTable, semi_join
from tillhouse.operators.quantiles import WEIGHT, weighted_median
from tillhouse.plans.layers import silver
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.gold import SUMMARY_KEYS, SUMMARY_MEASURES
from tillhouse.plans.quality.cleaning_audit import (
    rejected_records,
    with_original_record,
)
from tillhouse.plans.upkeep.change_feeds import merge_into_summary
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.bin_packing import Compactor
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse
from tillhouse.streaming import runtime
from tillhouse.streaming.runtime import AVAILABLE_NOW, REPLAY_BATCHES, History, Trigger

log = logging.getLogger(__name__)

STREAMED_SALES = Table(
    "silver", "streamed_sales", "Sales cleaned on arrival", partition_by=BY_BATCH
)
STREAMED_REJECTS = Table(
    "silver",
    "streamed_rejects",
    "Arrivals that could not be saved",
    partition_by=BY_BATCH,
)
BATCH_COUNTS = Table(
    "silver",
    "batch_counts",
    "Records kept and dropped in each batch",
    partition_by=BY_BATCH,
)
LIVE_SUMMARY = Table("gold", "live_summary", "The sales report over all records so far")


def _get_latest_prices(versions: DataFrame) -> DataFrame:
    """Return each item's latest price. Record counts only increase, so the latest version has the highest count."""
    latest = F.max(struct("priced_records", "master_price", "last_ingest")).alias(
        "latest"
    )
    return (
        versions.groupBy("item")
        .agg(latest)
        .select("item", "latest.*")
        .select(versions.columns)
    )


LIVE_PRICES = ChangeLog(
    Table(
        "silver",
        "live_prices",
        "Median price of each item after each batch that sold it",
        partition_by=BY_BATCH,
    ),
    _get_latest_prices,
)


def _get_latest_price_counts(versions: DataFrame) -> DataFrame:
    return versions.groupBy("item", "price_per_unit").agg(
        *(F.max(col).alias(col) for col in (WEIGHT, "last_ingest"))
    )


PRICE_COUNTS = ChangeLog(
    Table(
        "silver",
        "price_tallies",
        "How many streamed records of each item have each price",
        partition_by=BY_BATCH,
    ),
    _get_latest_price_counts,
)


def _make_price_lookup_loader(warehouse: Warehouse) -> Callable[[], LookupTable]:
    """Return a cached loader for the master prices. It reloads and sizes the lookup only when the table is replaced."""
    load_cached = lru_cache(maxsize=1)(
        lambda location: silver.load_master_prices(warehouse)
    )
    return lambda: load_cached(
        warehouse.exists(silver.ITEM_PRICES) and warehouse.location(silver.ITEM_PRICES)
    )


def start_cleaning(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Clean each record using the stored master prices, and append it to either the sales or the rejects table.

    Files from earlier batches are compacted as they accumulate.
    """
    load_prices = _make_price_lookup_loader(warehouse)
    append_counts = runtime.appender(warehouse, BATCH_COUNTS)
    compactors = [
        Compactor(warehouse, table) for table in (STREAMED_SALES, STREAMED_REJECTS)
    ]

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        repaired = silver.repair_records(with_original_record(batch), load_prices())
        observation = Observation()
        valid_sales = expect_or_drop(
            silver.select_silver_columns(repaired),
            silver.FINANCIAL_INTEGRITY,
            observation,
        )
        warehouse.append(STREAMED_SALES, batch_id, valid_sales)
        warehouse.append(STREAMED_REJECTS, batch_id, rejected_records(repaired))
        count_cols = (
            lit(count).cast("long").alias(name)
            for name, count in observation.get.items()
        )
        append_counts(
            warehouse.spark.range(1, numPartitions=1).select(*count_cols), batch_id
        )
        log.info(
            "batch %d: kept %d, dropped %d",
            batch_id,
            observation.get["kept"],
            observation.get["dropped"],
        )
        for compactor in compactors:
            compactor.compact_if_due(batch_id - 1)

    return [
        runtime.start_stream(warehouse, STREAMED_SALES, records, clean_batch, trigger)
    ]


def start_summary(
    warehouse: Warehouse,
    records: DataFrame,
    period: Period = REPORT_PERIOD,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Merge each batch's cleaned sales into the stored report. There is no watermark, so late sales always count."""
    calendar = dim_calendar(warehouse.spark, period)
    load_prices = _make_price_lookup_loader(warehouse)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        sales = silver.clean_sales(batch, load_prices())
        inserts = sales.withColumn("change_type", lit("insert"))
        merge_into_summary(warehouse, batch_id, inserts, calendar, LIVE_SUMMARY)

    return [
        runtime.start_stream(warehouse, LIVE_SUMMARY, records, merge_batch, trigger)
    ]


def start_master_prices(
    warehouse: Warehouse, records: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain exact median prices incrementally, without rereading old records.

    The state store holds one count per item and price, so an item with millions of prices cannot overload a single
    task or state entry. Each batch writes the updated counts and the medians of the items it contains.
    """
    price_counts = (
        silver.priced_records(records)
        .groupBy("item", "price_per_unit")
        .agg(F.count("*").alias(WEIGHT), F.max("ingest_datetime").alias("last_ingest"))
    )

    def upsert_prices(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        PRICE_COUNTS.add(warehouse, batch_id, updates.hint("rebalance"))
        counts = _get_latest_price_counts(
            semi_join(
                PRICE_COUNTS.versions(warehouse), updates.select("item").distinct()
            )
        )
        medians = weighted_median(
            counts, ["item"], "price_per_unit", "master_price", "priced_records"
        )
        last_ingests = counts.groupBy("item").agg(
            F.max("last_ingest").alias("last_ingest")
        )
        LIVE_PRICES.add(warehouse, batch_id, medians.join(last_ingests, "item"))

    return [
        runtime.start_stream(
            warehouse,
            PRICE_COUNTS.table,
            price_counts,
            upsert_prices,
            trigger,
            "update",
        )
    ]


def run_stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
    prices_until: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Compute master prices from the records ingested before ``prices_until``, then clean all records as a stream."""
    warehouse = runtime.replay_target(spark, warehouse)
    history = History.of_records(spark, data_dir)
    records_before_cutoff = history.rows.filter(
        F.col("ingest_datetime") < local_time(prices_until)
    )
    warehouse.replace(silver.ITEM_PRICES, silver.item_prices(records_before_cutoff))
    runtime.replay(warehouse, start_cleaning, history, batches=batches)
    return with_double_amounts(
        warehouse.read(STREAMED_SALES).drop("silver_processed_timestamp", BATCH_COLUMN)
    )


def run_stream_sales_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Store master prices, then incrementally update the sales report from a stream of raw records."""
    warehouse = runtime.replay_target(spark, warehouse)
    history = History.of_records(spark, data_dir)
    warehouse.replace(silver.ITEM_PRICES, silver.item_prices(history.rows))
    runtime.replay(warehouse, start_summary, history, batches=batches)
    return with_double_amounts(
        warehouse.read(LIVE_SUMMARY).select(*SUMMARY_KEYS, *SUMMARY_MEASURES)
    )


def run_stream_master_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Incrementally update each item's median price from a stream of raw records."""
    warehouse = runtime.replay_target(spark, warehouse)
    runtime.replay(
        warehouse,
        start_master_prices,
        History.of_records(spark, data_dir),
        batches=batches,
    )
    return with_double_amounts(LIVE_PRICES.current(warehouse))
