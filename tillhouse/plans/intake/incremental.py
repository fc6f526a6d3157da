"""Incrementally append newly arrived files to a bronze table, exactly once.

A load first appends rows and then records its files in a ledger. Both writes target the partition after the ledger's
latest, so a load interrupted between the two steps is overwritten by the next one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.dates import audit_timestamp, local_time
from tillhouse.operators.joins import lookup, semi_join
from tillhouse.plans.layers.bronze import CSV_TAGS, HEADERS
from tillhouse.sources.archive import pack
from tillhouse.sources.csv_files import CORRUPT_RECORD, WHOLE_FILE_BYTES, WholeFiles
from tillhouse.sources.datasets import read_deliveries
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse

LOADED_SALES = Table(
    "bronze",
    "loaded_sales",
    "Data lines of the files loaded so far",
    CSV_TAGS,
    BY_BATCH,
)
FILE_LEDGER = Table(
    "bronze", "file_ledger", "Files that a load has handled", partition_by=BY_BATCH
)

LOAD_CUTOFFS = (datetime(2024, 7, 1), datetime(2025, 1, 1), datetime(2025, 7, 1))


@dataclass(frozen=True)
class PendingLoad:
    """Files that have been appended to the bronze table but not yet recorded in the ledger."""

    batch_id: int
    files: DataFrame


def _find_new_files(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ledger entries for unprocessed files. For duplicates, ``copy_of`` names the first file with that content."""
    hashed = deliveries.select(
        "file_name", "arrived_at", sha2("content", 256).alias("content_hash")
    )
    if "part" in deliveries.columns:
        hashes = sort_array(
            collect_list(struct("part", sha2("content", 256).alias("hash")))
        )["hash"]
        file_hash = when(size(hashes) == 1, hashes[0]).otherwise(
            sha2(array_join(hashes, ""), 256)
        )
        hashed = deliveries.groupBy("file_name", "arrived_at").agg(
            file_hash.alias("content_hash")
        )
    new_files = materialize(hashed.join(ledger, "file_name", "left_anti"))
    processed_files = ledger.select(*new_files.columns, lit(False).alias("is_new"))
    candidates = processed_files.unionByName(new_files.withColumn("is_new", lit(True)))
    first_file = F.min(struct("is_new", "arrived_at", "file_name"))["file_name"]
    originals = candidates.groupBy("content_hash").agg(
        first_file.alias("original"), count("*").alias("files")
    )
    duplicate_hashes = originals.filter(col("files") > 1).drop("files")
    entries = lookup(new_files, duplicate_hashes, ["content_hash"])
    return entries.withColumn(
        "copy_of", nullif(col("original"), col("file_name"))
    ).drop("original")


def append_new_files(
    warehouse: Warehouse, deliveries: DataFrame, ingested_at: datetime | None = None
) -> PendingLoad | None:
    """Append rows from new, non-duplicate files without updating the ledger. Return None if no file is new."""
    if warehouse.exists(FILE_LEDGER):
        ledger = warehouse.read(FILE_LEDGER)
    else:
        placeholder_cols = {"content_hash": lit(""), BATCH_COLUMN: lit(0)}
        ledger = (
            deliveries.select("file_name", "arrived_at")
            .withColumns(placeholder_cols)
            .limit(0)
        )
    earliest_arrival = (
        deliveries.join(ledger, "file_name", "left_anti")
        .agg(F.min("arrived_at"))
        .first()[0]
    )
    if earliest_arrival is None:
        return None
    # This filter is pushed down to the scan, so the contents of older files are not read again.
    recent = deliveries.filter(col("arrived_at") >= local_time(earliest_arrival))
    load = PendingLoad(
        (ledger.agg(F.max(BATCH_COLUMN)).first()[0] or 0) + 1,
        _find_new_files(recent, ledger),
    )
    originals = semi_join(
        recent, load.files.filter(col("copy_of").isNull()).select("file_name")
    )
    records = (
        WholeFiles(originals)
        .records(HEADERS)
        .withColumn("ingest_datetime", audit_timestamp(ingested_at))
    )
    warehouse.append(LOADED_SALES, load.batch_id, records)
    return load


def load_new_files(
    warehouse: Warehouse,
    deliveries: DataFrame,
    load_number: int,
    ingested_at: datetime | None = None,
) -> bool:
    """Load unprocessed files and record them in the ledger under ``load_number``. Return False if there are none."""
    with scratch_scope():
        load = append_new_files(warehouse, deliveries, ingested_at)
        if load:
            warehouse.append(
                FILE_LEDGER,
                load.batch_id,
                load.files.withColumn("load_number", lit(load_number)),
            )
        return load is not None


def load_folder(
    warehouse: Warehouse,
    folder: str,
    load_number: int,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> bool:
    """Run ``load_new_files`` on the files under a folder. Large files are read in blocks by several tasks."""
    ledger = warehouse.read(FILE_LEDGER) if warehouse.exists(FILE_LEDGER) else None
    with scratch_scope():
        return load_new_files(
            warehouse,
            pack(warehouse.spark, folder, ledger, whole_file_bytes),
            load_number,
        )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per processed file, with its total and corrupt record counts in the bronze table."""
    if not warehouse.exists(FILE_LEDGER):
        schema = "file_name string, load_number int, copy_of string, records bigint, corrupt_records bigint"
        return warehouse.spark.createDataFrame([], schema)
    counts = (
        warehouse.read(LOADED_SALES)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"), count(CORRUPT_RECORD).alias("corrupt_records")
        )
    )
    files = warehouse.read(FILE_LEDGER).select("file_name", "load_number", "copy_of")
    return files.join(counts, "file_name", "left").fillna(
        0, ["records", "corrupt_records"]
    )


def run_incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    interrupted_load: int | None = 3,
) -> DataFrame:
    """Load the archive in arrival order: one load up to each cutoff, then one for the remaining files.

    To simulate failure recovery, ``interrupted_load`` first runs without writing its ledger entries and is then retried.
    """
    warehouse = warehouse or Warehouse.create(spark)
    deliveries = read_deliveries(spark, data_dir)
    snapshots = [
        deliveries.filter(col("arrived_at") < local_time(cutoff)) for cutoff in cutoffs
    ]
    for load_number, snapshot in enumerate([*snapshots, deliveries], start=1):
        if load_number == interrupted_load:
            append_new_files(warehouse, snapshot)
        load_new_files(warehouse, snapshot, load_number)
    return build_load_report(warehouse)
