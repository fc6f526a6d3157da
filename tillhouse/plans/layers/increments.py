"""Incrementally refresh all eight tables from newly arrived files.

A refresh appends the new files to the bronze table as one batch, records them in its ledger, and passes the batch to
``maintenance``. A batch missing from the ledger is overwritten by the next one, while a recorded batch is fully
processed before the next one starts. Any later refresh therefore recovers from an interrupted one.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.columns import with_double_amounts
from tillhouse.functions.dates import local_time
from tillhouse.plans.intake.appends import append_unloaded_files, get_ledger_table
from tillhouse.plans.layers import bronze, gold
from tillhouse.plans.layers.maintenance import ITEM_BUCKETS, SEGMENT, Batch, next_batch
from tillhouse.plans.layers.refresh import RefreshReport
from tillhouse.settings import REPORT_PERIOD, RUN_TIME, Period
from tillhouse.sources.datasets import read_deliveries
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import BY_BATCH, Table, Warehouse

RAW_SALES = replace(bronze.RAW_SALES, partition_by=BY_BATCH, hidden_columns=BY_BATCH)

REFRESH_CUTOFFS = (datetime(2025, 7, 1), datetime(2026, 1, 1))


def refresh_new_files(
    warehouse: Warehouse,
    deliveries_df: DataFrame,
    period: Period = REPORT_PERIOD,
    at: datetime = RUN_TIME,
    on_stored: Callable[[Table], None] | None = None,
    item_buckets: int = ITEM_BUCKETS,
) -> RefreshReport | None:
    """Update the tables to match a full refresh of all files seen. With nothing to process, this is a no-op returning None.

    A record's ingest time is its file's arrival time, so imputed sale dates are stable across refreshes. ``on_stored``
    is called for each table written, and aborts the refresh if it raises. The first refresh splits records without a
    price into ``item_buckets`` buckets; more buckets mean less data rewritten per price change but more files per batch.
    """

    def process_pending_batches() -> RefreshReport | None:
        report = None
        for batch_id in range(
            next_batch(warehouse), warehouse.next_batch(get_ledger_table(RAW_SALES))
        ):
            report = RefreshReport(on_stored=on_stored)
            report.add(RAW_SALES)
            raw_df = bronze.as_records(
                warehouse.read_pieces(
                    RAW_SALES, warehouse.pieces(RAW_SALES, [batch_id])
                )
            )
            Batch(
                warehouse, batch_id, batch_id == 0, period, at, item_buckets, report
            ).apply(raw_df.withColumn(SEGMENT, lit(0)))
        return report

    with scratch_scope():
        recovery_report = process_pending_batches()
        if new_batch := append_unloaded_files(warehouse, RAW_SALES, deliveries_df):
            new_batch.record(warehouse)
        return process_pending_batches() or recovery_report


def run_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = REFRESH_CUTOFFS,
) -> DataFrame:
    """Refresh with the files that arrived before each cutoff, then with all files. Return a report snapshot per refresh."""
    warehouse = warehouse or Warehouse.create(spark)
    deliveries_df = read_deliveries(spark, data_dir)
    snapshots = []
    cutoff_dfs = [
        deliveries_df.filter(col("arrived_at") < local_time(cutoff))
        for cutoff in cutoffs
    ]
    for refresh_number, arrived_df in enumerate([*cutoff_dfs, deliveries_df], start=1):
        refresh_new_files(warehouse, arrived_df)
        snapshots.append(
            materialize(
                warehouse.read(gold.SALES_SUMMARY).select(
                    lit(refresh_number).alias("refresh_number"), "*"
                )
            )
        )
    return with_double_amounts(reduce(DataFrame.unionByName, snapshots))
