"""Append delivered files to a bronze table exactly once per file name, timestamped with their arrival time.

A load writes its rows to the batch after the ledger's latest, then records its files in the ledger. A load interrupted
between the two steps is overwritten by the next. Unlike in ``incremental``, files are not deduplicated by content.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.operators.joins import LookupTable
from tillhouse.plans.layers.bronze import HEADERS
from tillhouse.sources.csv_files import WholeFiles
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse


def get_ledger_table(table: Table) -> Table:
    return Table(
        table.layer,
        f"{table.name}_ledger",
        f"The files loaded into {table.name}",
        partition_by=BY_BATCH,
    )


@dataclass(frozen=True)
class PendingAppend:
    """Files that have been appended to a table but not yet recorded in its ledger."""

    table: Table
    batch_id: int
    files: DataFrame

    def record(self, warehouse: Warehouse) -> None:
        entries = self.files.withColumn(BATCH_COLUMN, lit(self.batch_id))
        warehouse.replace_pieces(
            get_ledger_table(self.table), entries, (), self.batch_id
        )


def append_unloaded_files(
    warehouse: Warehouse, table: Table, deliveries: DataFrame
) -> PendingAppend | None:
    """Append rows from files not yet in the ledger. Return None if there are none, unless this is the initial load."""
    ledger = get_ledger_table(table)
    files = deliveries.select("file_name", "arrived_at")
    if ledger_exists := warehouse.exists(ledger):
        files = files.join(warehouse.read(ledger), "file_name", "left_anti")
    new_files = LookupTable(
        files, ["file_name"], lit(1), since=F.min("arrived_at").cast("string")
    )
    if ledger_exists and not new_files.measured["since"]:
        return None
    # This filter is pushed down to the scan, so the contents of older files are not read again.
    recent = deliveries.filter(
        col("arrived_at") >= lit(new_files.measured["since"]).cast("timestamp_ntz")
    )
    records = WholeFiles(new_files.holding(recent), ["arrived_at"]).records(HEADERS)
    load = PendingAppend(table, warehouse.next_batch(ledger), new_files.rows)
    warehouse.append(
        table, load.batch_id, records.withColumnRenamed("arrived_at", "ingest_datetime")
    )
    return load
