"""Change data capture between snapshots of the raw table, and a sales report updated incrementally from the changes."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, lit, map_entries, when

from tillhouse.columns import SALE_COLUMNS, with_double_amounts
from tillhouse.concurrency import side_by_side
from tillhouse.functions.categories import is_present
from tillhouse.functions.dates import local_time
from tillhouse.functions.keys import date_key
from tillhouse.operators.changes import (
    SIDE,
    Reloads,
    keyed_changes,
    keyless_changes,
    snapshot_times,
    two_versions,
)
from tillhouse.operators.digests import Digests
from tillhouse.operators.expectations import expect_or_drop
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.gold import (
    SUMMARY_KEYS,
    SUMMARY_MEASURES,
    aggregate_by_report_group,
)
from tillhouse.plans.layers.silver import FINANCIAL_INTEGRITY, repair_records
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_snapshots
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BATCH_COLUMN, BY_BATCH, Table, Warehouse

KEYED_CHANGES = Table(
    "bronze", "keyed_changes", "Sales inserted, deleted and updated by each reload"
)
UNMATCHED_ROWS = Table(
    "bronze",
    "unmatched_rows",
    "Rows whose id is missing or repeated, and so cannot be compared",
)
KEYLESS_CHANGES = Table(
    "bronze", "keyless_changes", "Rows inserted and deleted by each reload"
)
CLEAN_CHANGES = Table(
    "silver", "clean_sales_changes", "Clean sales inserted and deleted by each reload"
)
RUNNING_SUMMARY = Table(
    "gold", "running_summary", "The sales report, kept current by merging in changes"
)
SUMMARY_HISTORY = Table(
    "gold",
    "summary_history",
    "The sales report after each reload",
    partition_by=BY_BATCH,
)

AUDIT_COLUMNS = (
    "ingest_datetime",
    "bronze_ingest_datetime",
    "silver_processed_timestamp",
)
_TIME = "ingest_datetime"
_FEED_COLUMNS = ["snapshot_time", "change_type", *SALE_COLUMNS]


def get_digest_table(table: Table) -> Table:
    """Return the table that caches the digests for a table's change feed, so each version is hashed only once."""
    return Table(
        table.layer,
        f"{table.name}_digests",
        f"Digests per bucket of the versions behind {table.name}",
    )


def get_last_refresh_changes(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the rows inserted and deleted by the latest write to a table or a subset of its partitions.

    Audit timestamps are ignored. Only buckets whose digests differ are compared, and the digests of the new rows are
    stored for the next call.
    """
    stored_digests = (
        warehouse.read(get_digest_table(table))
        if warehouse.exists(get_digest_table(table))
        else None
    )
    stored_versions = (
        {row.version for row in stored_digests.select("version").distinct().collect()}
        if stored_digests
        else set()
    )
    version_dfs, digest_dfs = [], []
    for side, df in zip((-1, 1), warehouse.last_change(table)):
        version = sha256(
            repr((sorted(df.inputFiles()), df.dtypes)).encode()
        ).hexdigest()
        # Map columns cannot be grouping keys, so compare them as sorted arrays of entries.
        sorted_maps = {
            name: array_sort(map_entries(name))
            for name, dtype in df.dtypes
            if dtype.startswith("map")
        }
        df = df.filter(f"NOT ({table.hidden_rows or False})").withColumns(sorted_maps)
        version_dfs.append(df.drop(*table.hidden_columns, *AUDIT_COLUMNS))
        hasher = Digests(version_dfs[-1].columns)
        digests = (
            stored_digests.filter(col("version") == version)
            if version in stored_versions
            else hasher.of(version_dfs[-1])
        )
        digest_dfs.append(
            digests.withColumns({"version": lit(version), SIDE: lit(side)})
        )
    stored_digests = warehouse.replace(
        get_digest_table(table), DataFrame.unionByName(*digest_dfs)
    )
    return keyless_changes(
        hasher.differing_rows(two_versions(*version_dfs), stored_digests)
    )


def _get_or_compute_snapshot_digests(
    warehouse: Warehouse, table: Table, df: DataFrame, hasher: Digests
) -> DataFrame:
    """Return the stored digests of all snapshots, first computing them for any that are new or changed in row count."""
    if not warehouse.exists(table):
        return warehouse.replace(table, hasher.of(df, _TIME))
    stored_digests = warehouse.read(table)
    stale_timestamps = snapshot_times(
        df.groupBy(_TIME).count().subtract(stored_digests.groupBy(_TIME).sum("rows")),
        _TIME,
    )
    if not stale_timestamps:
        return stored_digests
    is_stale = col(_TIME).isin(*map(local_time, stale_timestamps))
    return warehouse.replace(
        table,
        stored_digests.filter(~is_stale).unionByName(
            hasher.of(df.filter(is_stale), _TIME)
        ),
    )


def pair_consecutive_snapshots(
    warehouse: Warehouse,
    feed_table: Table,
    sales: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Pair each snapshot's sales with the previous snapshot's. Return all paired rows and those in changed buckets."""
    sales = sales.select(*SALE_COLUMNS, _TIME)
    hasher = Digests(SALE_COLUMNS, keys)
    reloads = Reloads(snapshots, _TIME)
    versions = reloads.paired(sales)
    digests = reloads.paired(
        _get_or_compute_snapshot_digests(
            warehouse, get_digest_table(feed_table), sales, hasher
        )
    )
    return versions, hasher.differing_rows(versions, digests, "snapshot_time")


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """Clean each snapshot independently, using master prices computed from that snapshot only."""
    return expect_or_drop(
        repair_records(snapshots, scope=["ingest_datetime"]), FINANCIAL_INTEGRITY
    )


def compute_clean_sales_changes(
    warehouse: Warehouse, snapshots: DataFrame
) -> DataFrame:
    """Return the clean sales inserted and deleted between consecutive snapshots."""
    _, changed_bucket_rows = pair_consecutive_snapshots(
        warehouse, CLEAN_CHANGES, clean_snapshots(snapshots), snapshots
    )
    return keyless_changes(changed_bucket_rows)


def merge_into_summary(
    warehouse: Warehouse,
    batch_id: int,
    changes: DataFrame,
    calendar: DataFrame,
    table: Table = RUNNING_SUMMARY,
) -> bool:
    """Add inserted clean sales to the stored report and subtract deleted ones, skipping batches already merged.

    The report also tracks a sale count per group, because the measures alone cannot distinguish an empty group from
    one whose sales net to zero. Batch ids must be increasing.
    """
    sign = when(col("change_type") == "delete", -1).otherwise(1).cast("long")
    daily_deltas = changes.groupBy(date_key("transaction_date").alias("date_key")).agg(
        F.sum(sign * col("quantity")).alias("total_items_sold"),
        F.sum(when(sign > 0, col("total_spent")).otherwise(-col("total_spent"))).alias(
            "total_revenue"
        ),
        F.sum(sign * col("transaction_id").isNotNull().cast("long")).alias(
            "total_transactions"
        ),
        F.sum(sign).alias("sales"),
    )

    def apply_deltas(stored_summary: DataFrame | None) -> DataFrame:
        summary = aggregate_by_report_group(daily_deltas, calendar)
        if stored_summary is not None:
            sum_exprs = (
                F.sum(name).alias(name) for name in (*SUMMARY_MEASURES, "sales")
            )
            summary = (
                summary.unionByName(stored_summary)
                .groupBy(SUMMARY_KEYS)
                .agg(*sum_exprs)
            )
        return summary.filter(col("sales") > 0)

    return warehouse.merge(table, batch_id, apply_deltas)


def run_change_feed_keyed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the inserts, deletes and updates between snapshots, keyed by transaction id, and the unmatched rows."""
    warehouse = warehouse or Warehouse.create(spark)
    snapshots = read_snapshots(spark, data_dir)
    versions, changed_bucket_rows = pair_consecutive_snapshots(
        warehouse, KEYED_CHANGES, snapshots, snapshots, ["transaction_id"]
    )
    feed = keyed_changes(
        versions,
        ["snapshot_time", "transaction_id"],
        is_present(col("transaction_id")),
        changed_bucket_rows,
    )
    outputs = (KEYED_CHANGES, feed.changes.select(_FEED_COLUMNS)), (
        UNMATCHED_ROWS,
        feed.rejected,
    )
    return side_by_side(
        spark, *(partial(warehouse.replace, *output) for output in outputs)
    )[0]


def run_change_feed_keyless(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the rows inserted and deleted between snapshots, for data without a reliable key."""
    warehouse = warehouse or Warehouse.create(spark)
    snapshots = read_snapshots(spark, data_dir)
    _, changed_bucket_rows = pair_consecutive_snapshots(
        warehouse, KEYLESS_CHANGES, snapshots, snapshots
    )
    return warehouse.replace(
        KEYLESS_CHANGES, keyless_changes(changed_bucket_rows).select(_FEED_COLUMNS)
    )


def run_clean_sales_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the changes to clean sales between snapshots, including those caused only by a new master price or date."""
    warehouse = warehouse or Warehouse.create(spark)
    snapshots = read_snapshots(spark, data_dir)
    changes = compute_clean_sales_changes(warehouse, snapshots)
    return with_double_amounts(
        warehouse.replace(CLEAN_CHANGES, changes.select(_FEED_COLUMNS))
    )


def run_summary_from_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = REPORT_PERIOD,
) -> DataFrame:
    """Write the report for the first snapshot, merge each later snapshot's changes, and return every report version."""
    warehouse = warehouse or Warehouse.create(spark)
    snapshots = read_snapshots(spark, data_dir)
    calendar = dim_calendar(spark, period)
    # If there are no snapshots, run one empty batch so the tables are still created.
    timestamps = snapshot_times(snapshots, "ingest_datetime") or [datetime.min]
    feed = materialize(compute_clean_sales_changes(warehouse, snapshots))
    for batch_id, snapshot_time in enumerate(map(local_time, timestamps)):
        if batch_id == 0:
            first_snapshot = snapshots.filter(col("ingest_datetime") == snapshot_time)
            changes = clean_snapshots(first_snapshot).withColumn(
                "change_type", lit("insert")
            )
        else:
            changes = feed.filter(col("snapshot_time") == snapshot_time)
        merge_into_summary(warehouse, batch_id, changes, calendar)
        if warehouse.next_batch(RUNNING_SUMMARY) == batch_id + 1:
            report = warehouse.read(RUNNING_SUMMARY).select(
                *SUMMARY_KEYS, *SUMMARY_MEASURES
            )
            warehouse.append(
                SUMMARY_HISTORY,
                batch_id,
                report.select(snapshot_time.alias("snapshot_time"), "*"),
            )
    return with_double_amounts(warehouse.read(SUMMARY_HISTORY).drop(BATCH_COLUMN))
