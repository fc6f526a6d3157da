"""Atomically publish the silver and gold tables of a snapshot, and roll back bad releases.

Each of the five tables is partitioned by release. Readers query views that filter on the latest release in a small
manifest table. The manifest is replaced in a single statement, so all five views switch together and a rollback does
not touch any sales data.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit, max_by

from tillhouse.columns import with_double_amounts
from tillhouse.concurrency import side_by_side
from tillhouse.functions.dates import local_time, month_start
from tillhouse.operators.changes import snapshot_times
from tillhouse.plans.layers import gold, silver
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.layers.refresh import table_measures
from tillhouse.settings import REPORT_PERIOD, RUN_TIME, Period
from tillhouse.sources.datasets import read_snapshots
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    silver.CLEAN_SALES,
    gold.DIM_ITEM,
    gold.DIM_LOCATION,
    gold.FACT_SALES,
    gold.SALES_SUMMARY,
)
RELEASES = Table(
    "gold",
    "releases",
    "The release that readers see, which is the last, and those it can fall back on",
)

RETAINED_RELEASES = 5

_RELEASE, _MONTH = "release", "sale_month"
_HISTORY_SCHEMA = (
    "snapshot_time timestamp_ntz, event string, table_name string, visible_snapshot timestamp_ntz, "
    "row_count bigint, items_sold bigint, revenue double"
)
_SIMULATED_FAILURE_MESSAGE = "stopped on purpose to rehearse recovery"


class ReleaseFailed(RuntimeError):
    """Raised when a release fails partway. Readers still see a complete release; publish again to recover."""


def get_versioned_table(table: Table) -> Table:
    """Return the backing table that stores the releases of a published table."""
    month_partition = (
        (_MONTH,) if table in (silver.CLEAN_SALES, gold.FACT_SALES) else ()
    )
    comment = f"Every kept release of {table.name}"
    return replace(
        table,
        name=f"{table.name}_releases",
        comment=comment,
        partition_by=(_RELEASE, *month_partition),
    )


def create_release_views(warehouse: Warehouse) -> None:
    """Create the five views. Publishing also does this, so only sessions without a metastore need to call it."""
    for table in PUBLISHED_TABLES:
        versioned_table = get_versioned_table(table)
        if not (warehouse.exists(versioned_table) and warehouse.exists(RELEASES)):
            raise LookupError(f"no release has been stored in {warehouse.root}")
        warehouse.define(
            table,
            f"SELECT * EXCEPT ({_RELEASE}) FROM {warehouse.full_name(versioned_table)} "
            f"WHERE {_RELEASE} = (SELECT max({_RELEASE}) FROM {warehouse.full_name(RELEASES)})",
        )


def _get_retained_release_numbers(warehouse: Warehouse) -> list[int]:
    return (
        sorted(row[_RELEASE] for row in warehouse.read(RELEASES).collect())
        if warehouse.exists(RELEASES)
        else []
    )


def publish_release(
    warehouse: Warehouse,
    raw_df: DataFrame,
    snapshot_time: datetime,
    period: Period = REPORT_PERIOD,
    run_time: datetime | None = None,
    *,
    keep: int = RETAINED_RELEASES,
    guard: Callable[[Table, DataFrame], DataFrame] = lambda table, rows: rows,
) -> int:
    """Build the five tables from one snapshot's raw records, publish them atomically, and return the release number.

    ``keep`` previous releases are retained for rollback. ``guard`` is applied to each table's rows before the write
    and can add validation checks. A failed check, or any other failure, raises ``ReleaseFailed``.
    """
    if keep < 1:
        raise ValueError(
            "the release that readers see has to be kept while the next is built"
        )
    spark = warehouse.spark
    retained_releases = _get_retained_release_numbers(warehouse)
    release_number = max(retained_releases, default=0) + 1
    new_release_df = spark.range(1, numPartitions=1).select(
        lit(release_number).alias(_RELEASE),
        local_time(snapshot_time).alias("snapshot_time"),
    )

    def write_table(table: Table, rows: DataFrame) -> DataFrame:
        """Write the rows as the new release, replacing any release not in the manifest (expired, failed or rolled back)."""
        versioned_table = get_versioned_table(table)
        stale_partitions = [
            partition
            for partition in warehouse.pieces(versioned_table)
            if int(partition.values[_RELEASE]) not in retained_releases
        ]
        rows = rows.hint("rebalance", _MONTH) if _MONTH in rows.columns else rows
        warehouse.replace_pieces(
            versioned_table,
            guard(table, rows).withColumn(_RELEASE, lit(release_number)),
            stale_partitions,
        )
        return warehouse.read(versioned_table).filter(col(_RELEASE) == release_number)

    def write_facts_and_summary(clean_df: DataFrame) -> None:
        facts_df = write_table(gold.FACT_SALES, gold.fact_sales(clean_df, col(_MONTH)))
        write_table(
            gold.SALES_SUMMARY,
            gold.sales_summary(facts_df, dim_calendar(spark, period, run_time)),
        )

    try:
        with scratch_scope():
            sales_df = silver.clean_sales(raw_df, at=run_time).withColumn(
                _MONTH, month_start("transaction_date")
            )
            clean_df = write_table(silver.CLEAN_SALES, sales_df)
        side_by_side(
            spark,
            partial(write_facts_and_summary, clean_df),
            partial(write_table, gold.DIM_ITEM, gold.dim_item(clean_df)),
            partial(write_table, gold.DIM_LOCATION, gold.dim_location(clean_df)),
        )
        manifest_df = (
            warehouse.read(RELEASES)
            if retained_releases
            else warehouse.replace(RELEASES, new_release_df.limit(0))
        )
        create_release_views(warehouse)
        warehouse.replace(
            RELEASES,
            manifest_df.filter(col(_RELEASE).isin(retained_releases[-keep:]))
            .unionByName(new_release_df)
            .coalesce(1),
        )
    except Exception as error:
        failure = ReleaseFailed(
            f"release {release_number}, of the reload of {snapshot_time}, failed"
        )
        log.error("%s", failure)
        raise failure from error
    return release_number


def roll_back(warehouse: Warehouse) -> int:
    """Roll back to the previous release and return its number. No sales data is rebuilt or reread."""
    retained_releases = _get_retained_release_numbers(warehouse)
    if len(retained_releases) < 2:
        raise ValueError("there is no earlier release to fall back on")
    warehouse.replace(
        RELEASES, warehouse.read(RELEASES).filter(col(_RELEASE) < retained_releases[-1])
    )
    create_release_views(warehouse)
    return retained_releases[-2]


def get_published_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the ``table_measures`` of the five views, with the snapshot time of the current release."""
    visible_snapshot = (
        warehouse.read(RELEASES).agg(max_by("snapshot_time", _RELEASE)).scalar()
    )
    metrics_df = table_measures(warehouse, PUBLISHED_TABLES)
    return metrics_df.select(
        "table_name",
        visible_snapshot.alias("visible_snapshot"),
        *metrics_df.columns[1:],
    )


def _inject_fact_write_failure(table: Table, rows: DataFrame) -> DataFrame:
    """Add a failing final task to the fact table write."""
    failing_df = rows.sparkSession.range(1, numPartitions=1).filter(
        assert_true(col("id") < 0, _SIMULATED_FAILURE_MESSAGE).isNull()
    )
    return (
        rows.unionByName(failing_df.drop("id"), allowMissingColumns=True)
        if table == gold.FACT_SALES
        else rows
    )


def run_publish_release(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    period: Period = REPORT_PERIOD,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish a release for each snapshot in order, and return the published metrics after every event.

    To exercise recovery when there are multiple snapshots, the last release first fails during its fact table write,
    then is published, and is finally rolled back.
    """
    warehouse = warehouse or Warehouse.create(spark)
    snapshots_df = read_snapshots(spark, data_dir)
    history_dfs = [spark.read.schema(_HISTORY_SCHEMA).parquet()]
    timestamps = snapshot_times(snapshots_df, "ingest_datetime")

    def record_event(snapshot_time: datetime, event: str) -> None:
        event_columns = local_time(snapshot_time).alias("snapshot_time"), lit(
            event
        ).alias("event")
        history_dfs.append(
            materialize(
                with_double_amounts(get_published_metrics(warehouse)).select(
                    *event_columns, "*"
                )
            )
        )

    for snapshot_time in timestamps:
        raw_df = snapshots_df.filter(
            col("ingest_datetime") == local_time(snapshot_time)
        )
        simulate_failure = timestamps[0] < snapshot_time == timestamps[-1]
        if simulate_failure:
            try:
                publish_release(
                    warehouse,
                    raw_df,
                    snapshot_time,
                    period,
                    run_time,
                    guard=_inject_fact_write_failure,
                )
            except ReleaseFailed as failure:
                if _SIMULATED_FAILURE_MESSAGE not in str(failure.__cause__):
                    raise
                record_event(snapshot_time, "stopped")
        publish_release(warehouse, raw_df, snapshot_time, period, run_time)
        record_event(snapshot_time, "published")
        if simulate_failure:
            roll_back(warehouse)
            record_event(snapshot_time, "rolled_back")
    return reduce(DataFrame.unionByName, history_dfs)
