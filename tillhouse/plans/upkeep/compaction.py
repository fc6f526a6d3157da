"""Compact the small files of an append-only table in place between loads."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tillhouse.plans.intake.appends import append_unloaded_files, get_ledger_table
from tillhouse.plans.layers.bronze import BRONZE_COLUMNS, CSV_TAGS, as_records
from tillhouse.sources.bin_packing import compact_table
from tillhouse.sources.datasets import read_deliveries
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.sizing import TARGET_FILE_BYTES, Compaction
from tillhouse.sources.warehouse import BY_BATCH, Table, Warehouse

APPENDED_SALES = Table(
    "bronze",
    "appended_sales",
    "Data lines of the files loaded so far",
    CSV_TAGS,
    BY_BATCH,
    hidden_columns=BY_BATCH,
)


def load_files(warehouse: Warehouse, deliveries_df: DataFrame) -> None:
    """Append the files that have not been loaded yet and record them in the ledger."""
    with scratch_scope():
        if load := append_unloaded_files(warehouse, APPENDED_SALES, deliveries_df):
            load.record(warehouse)


def compact_loads(
    warehouse: Warehouse,
    target_bytes: int = TARGET_FILE_BYTES,
    on_written: Callable[[], None] | None = None,
) -> Compaction:
    """Compact all batches recorded in the ledger."""
    last_batch_id = warehouse.last_batch(get_ledger_table(APPENDED_SALES))
    return compact_table(
        warehouse, APPENDED_SALES, last_batch_id, target_bytes, on_written
    )


def run_compact_bronze_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the archive by quarter, compact the table before and after the last load, and return it.

    To exercise recovery, the first compaction is interrupted once just before it commits.
    """
    warehouse = warehouse or Warehouse.create(spark)
    deliveries_df = read_deliveries(spark, data_dir)
    quarter = trunc("arrived_at", "quarter")

    def simulate_failure() -> None:
        raise InterruptedError("stopped on purpose to rehearse recovery")

    earlier_quarters = sorted(
        row[0] for row in deliveries_df.select(quarter).distinct().collect()
    )[:-1]
    for quarter_start in earlier_quarters:
        load_files(warehouse, deliveries_df.filter(quarter <= quarter_start))
    if earlier_quarters:
        with suppress(InterruptedError):
            compact_loads(warehouse, target_bytes, simulate_failure)
        compact_loads(warehouse, target_bytes)
    load_files(warehouse, deliveries_df)
    compact_loads(warehouse, target_bytes)
    return as_records(warehouse.read(APPENDED_SALES)).select(BRONZE_COLUMNS)
