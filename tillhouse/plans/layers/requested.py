"""Process multiple refresh requests in one job, each with its own source path, prices and calendar.

Computation is shared across runs. Records are read and counted once, under the longest requested path that prefixes
their file name, and only those counts are replicated to the shorter prefixes. Each distinct path is cleaned once and
aggregated by day. Each run then sums the daily totals in its date range, so neither a frequently requested path nor a
decades-long date range causes record-level fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.columns import with_double_amounts
from tillhouse.concurrency import side_by_side
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.dates import date_names, date_parts, holiday_flags
from tillhouse.operators.joins import LookupTable, lookup
from tillhouse.operators.quantiles import WEIGHT
from tillhouse.plans.intake.run_settings import validate_runs
from tillhouse.plans.layers import silver
from tillhouse.plans.layers.gold import SUMMARY_KEYS, SUMMARY_MEASURES
from tillhouse.sources.datasets import read_records, read_refresh_runs
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Table, Warehouse

PATH_PRICES = Table(
    "silver", "path_prices", "The master prices of each requested source path"
)
RUN_STATUS = Table(
    "silver",
    "run_status",
    "Whether each requested refresh was valid, and the records it kept",
)
RUN_SUMMARIES = Table(
    "gold", "run_summaries", "The sales report of each requested refresh"
)

_PATH_COLUMN = "source_path_sales"
_AMOUNT_COLUMNS = ["quantity", "price_per_unit", "total_spent"]


def _join_on_path_prefix(df: DataFrame, col_name: str, paths: LookupTable) -> DataFrame:
    """Join each row to every requested path that prefixes ``col_name``, using an equi-join on prefixes of those lengths."""
    lengths = F.filter(
        lit(sorted(paths.measured["lengths"])).cast("array<int>"),
        lambda n: n <= length(col_name),
    )
    return paths.holding(
        df.withColumn(
            _PATH_COLUMN, explode(transform(lengths, lambda n: left(col_name, n)))
        )
    )


def _count_sales_by_path(raw_df: DataFrame, paths: LookupTable) -> DataFrame:
    """Return the distinct standardized sales under each path, with counts of ``records`` and non-null ``ids``."""
    files_df = _join_on_path_prefix(
        raw_df.groupBy("file_name").agg(count("*").alias("records")), "file_name", paths
    )
    longest_prefix_df = files_df.groupBy("file_name").agg(
        F.max(_PATH_COLUMN).alias("nearest"), F.max("records").alias("records")
    )
    matched_df = lookup(
        raw_df, longest_prefix_df, ["file_name"], weight=col("records")
    ).dropna(subset="nearest")
    grouped = silver.standardize(matched_df).groupBy(
        "nearest", "item", "item_assumed", "transaction_date", *_AMOUNT_COLUMNS
    )
    counts_df = materialize(
        grouped.agg(count("*").alias("records"), count("transaction_id").alias("ids"))
    )

    path_pairs_df = _join_on_path_prefix(
        paths.rows.select(col(_PATH_COLUMN).alias("nearest")), "nearest", paths
    )
    prefixes_df = path_pairs_df.groupBy("nearest").agg(
        collect_list(_PATH_COLUMN).alias("paths")
    )
    return (
        lookup(counts_df, prefixes_df, ["nearest"])
        .withColumn(_PATH_COLUMN, explode("paths"))
        .drop("nearest", "paths")
    )


def _compute_daily_totals(sales_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Aggregate the report measures and the financial integrity rule's kept and dropped counts by path and day."""
    joined_df = LookupTable(prices_df, [_PATH_COLUMN, "item"], is_stored=True).attach(
        sales_df
    )
    price = coalesce("price_per_unit", "master_price")
    repaired_df = silver.fill_missing_amounts(
        joined_df.withColumn("price_per_unit", price)
    )
    is_valid = silver.FINANCIAL_INTEGRITY.passes
    record_count = col("records")
    measures = (
        col("quantity") * record_count,
        col("total_spent") * record_count.cast("decimal(19,0)"),
        col("ids"),
    )
    return repaired_df.groupBy(_PATH_COLUMN, col("transaction_date").alias("date")).agg(
        *(
            sum_or_zero(value, is_valid).alias(name)
            for name, value in zip(SUMMARY_MEASURES, measures)
        ),
        sum_or_zero(record_count, is_valid).alias("kept"),
        sum_or_zero(record_count, ~is_valid).alias("dropped"),
    )


def _build_run_summaries(runs_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Build each run's report, joining its path's daily totals by year, and only for in-range years that have sales."""
    date_col = col("date")
    salt = xxhash64("run_id")
    days_by_year = daily_df.filter(col("kept") > 0).groupBy(
        _PATH_COLUMN, F.year(date_col).alias("year")
    )
    days_by_year = LookupTable(
        days_by_year.agg(
            collect_list(struct(date_col, *SUMMARY_MEASURES)).alias("days")
        ),
        [_PATH_COLUMN, "year"],
    )
    years_by_path = LookupTable(
        days_by_year.rows.groupBy(_PATH_COLUMN).agg(
            collect_list("year").alias("years")
        ),
        [_PATH_COLUMN],
    )

    def is_year_in_range(year: Column) -> Column:
        return year.between(F.year("start_day"), F.year("end_day"))

    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the explode.
    runs_df = runs_df.repartition(
        int(runs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "run_id"
    )
    run_years_df = years_by_path.attach(runs_df, spread=salt).withColumn(
        "year", explode(F.filter("years", is_year_in_range))
    )
    run_days_df = days_by_year.attach(run_years_df, spread=salt).select(
        "run_id", "start_day", "end_day", inline("days")
    )
    attributes = date_parts(date_col) | date_names(date_col) | holiday_flags(date_col)
    grouped = run_days_df.filter(
        date_col.between(col("start_day"), col("end_day"))
    ).groupBy("run_id", *(attributes[name].alias(name) for name in SUMMARY_KEYS))
    return grouped.agg(*(F.sum(name).alias(name) for name in SUMMARY_MEASURES))


def process_refresh_requests(
    warehouse: Warehouse, requests_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Write the report and path prices for each valid request, and the status of every request. Return the reports.

    A request covers the raw records whose file name has its source path as a literal prefix. Paths may be duplicated
    or nested. An invalid request has its status recorded and does not block the others. Each call overwrites the tables.
    """
    with scratch_scope():
        runs_df = materialize(validate_runs(requests_df))
        is_valid = col("status") == "valid"
        paths_df = runs_df.filter(is_valid).select(_PATH_COLUMN).distinct()
        sales_df = _count_sales_by_path(
            raw_df,
            LookupTable(
                paths_df, [_PATH_COLUMN], lengths=collect_set(length(_PATH_COLUMN))
            ),
        )

        price_groups = sales_df.filter(silver.is_priced()).groupBy(
            _PATH_COLUMN, "item", "price_per_unit"
        )
        histogram_df = price_groups.agg(F.sum("records").alias(WEIGHT))
        prices_df = warehouse.replace(
            PATH_PRICES,
            silver.compute_non_null_master_prices(histogram_df, [_PATH_COLUMN]),
        )
        daily_df = materialize(_compute_daily_totals(sales_df, prices_df))

        def write_status() -> DataFrame:
            counts_df = daily_df.groupBy(_PATH_COLUMN).agg(
                *(F.sum(name).alias(name) for name in ("kept", "dropped"))
            )
            count_cols = {
                name: when(is_valid, coalesce(name, lit(0)))
                for name in ("kept", "dropped")
            }
            status_df = lookup(runs_df, counts_df, [_PATH_COLUMN]).withColumns(
                count_cols
            )
            return warehouse.replace(
                RUN_STATUS,
                status_df.select("run_id", _PATH_COLUMN, "status", *count_cols),
            )

        def write_summaries() -> DataFrame:
            return warehouse.replace(
                RUN_SUMMARIES, _build_run_summaries(runs_df.filter(is_valid), daily_df)
            )

        return side_by_side(warehouse.spark, write_summaries, write_status)[0]


def run_requested_refreshes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all refresh requests together, each from its own source path, and return their stored reports."""
    requests_df = read_refresh_runs(spark, data_dir)
    raw_df = read_records(spark, data_dir)
    return with_double_amounts(
        process_refresh_requests(
            warehouse or Warehouse.create(spark), requests_df, raw_df
        )
    )
