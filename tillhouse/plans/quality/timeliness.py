"""Timeliness checks: late-arriving sales, gaps in store activity, missing dates and calendar coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    left,
    length,
    lit,
    sequence,
    size,
    stack,
    struct,
    to_date,
    when,
)

from tillhouse.columns import with_double_amounts
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.categories import UNKNOWN
from tillhouse.functions.dates import is_working_day
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import (
    WEIGHT,
    histogram,
    lower_quantile,
    with_cumulative_counts,
)
from tillhouse.plans.intake.run_settings import filter_valid_runs
from tillhouse.plans.layers.silver import (
    get_dated_records,
    get_valid_sales,
    standardize,
)
from tillhouse.settings import REPORT_PERIOD, Period
from tillhouse.sources.datasets import read_records, read_refresh_runs


def measure_ingest_delay(
    dated_records: DataFrame, late_after_days: int = 7
) -> DataFrame:
    """Summarize days from sale to ingest per location. Future-dated records are counted but have a null delay."""
    delay_days = datediff(to_date("ingest_datetime"), "transaction_date")
    delay_counts = histogram(
        dated_records.withColumn("delay", when(delay_days >= 0, delay_days)),
        ["location"],
        "delay",
    )
    return (
        with_cumulative_counts(delay_counts, ["location"], "delay")
        .groupBy("location")
        .agg(
            F.sum(WEIGHT).alias("records"),
            sum_or_zero(WEIGHT, col("delay").isNull()).alias("future_dated"),
            sum_or_zero(WEIGHT, col("delay") > late_after_days).alias("late"),
            lower_quantile("delay", 50).alias("median_delay"),
            lower_quantile("delay", 95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def find_missing_store_days(
    dated_records: DataFrame, period: Period, min_days: int = 3
) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days without records between a store's active days."""
    store_records = dated_records.filter(
        period.holds("transaction_date") & (col("location") != UNKNOWN)
    )
    next_active_day = lead("transaction_date").over(
        Window.partitionBy("location").orderBy("transaction_date")
    )
    working_days = F.filter(
        sequence("gap_start", "gap_end"), lambda day: is_working_day(day)
    )
    return (
        store_records.select("location", "transaction_date")
        .distinct()
        .withColumns(
            {
                "gap_start": date_add("transaction_date", 1),
                "gap_end": date_sub(next_active_day, 1),
            }
        )
        .drop("transaction_date")
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= min_days)
        .withColumn("working_days", size(working_days))
    )


def impute_date_from_file(sales: DataFrame) -> DataFrame:
    """Impute missing dates with the file's most frequent sale date (latest on ties), or the ingest date if none."""
    is_date_missing = col("date_assumed")
    counts = (
        sales.filter(~is_date_missing)
        .groupBy("file_name", "transaction_date")
        .agg(count("*").alias("support"))
    )
    modal_dates = counts.groupBy("file_name").agg(
        F.max(struct("support", "transaction_date")).alias("usual")
    )
    modal_dates = modal_dates.select(
        "file_name", "usual.support", col("usual.transaction_date").alias("file_date")
    )
    undated = sales.filter(is_date_missing).select(
        "transaction_id", "file_name", col("transaction_date").alias("ingest_date")
    )
    imputed_date = coalesce("file_date", "ingest_date")
    return lookup(undated, modal_dates, ["file_name"], costly=True).select(
        "transaction_id",
        "file_name",
        imputed_date.alias("recovered_date"),
        when(col("file_date").isNull(), "ingest")
        .otherwise("file")
        .alias("date_source"),
        coalesce("support", lit(0)).alias("support"),
        datediff("ingest_date", imputed_date).alias("days_moved"),
    )


def _daily_sales_by_prefix(
    valid_sales: DataFrame, prefix_lengths: list[int]
) -> DataFrame:
    """Aggregate sales by file and day, then emit one row for each file name prefix of the given lengths."""
    daily = valid_sales.groupBy("file_name", col("transaction_date").alias("day")).agg(
        count("*").alias("sales"), F.sum("total_spent").alias("revenue")
    )
    exploded = daily.withColumn(
        "length", explode(lit(prefix_lengths).cast("array<int>"))
    )
    valid_prefixes = exploded.filter(col("length") <= length("file_name"))
    return valid_prefixes.select(
        left("file_name", "length").alias("path"), "day", "sales", "revenue"
    )


def compute_calendar_coverage(valid_sales: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the sales under each valid run's source path that fall before, within and after its calendar range.

    To avoid joining runs to individual sales, daily running totals are computed per path and looked up at each run's
    start and end dates.
    """
    bounds = runs.select(
        "run_id",
        col("source_path_sales").alias("path"),
        stack(lit(2), lit(True), "start_day", lit(False), "end_day").alias(
            "is_start", "day"
        ),
    )
    prefix_lengths = bounds.agg(collect_set(length("path"))).first()[0]
    daily = (
        _daily_sales_by_prefix(valid_sales, sorted(prefix_lengths))
        .unionByName(bounds.select("path", "day", "is_start"), allowMissingColumns=True)
        .groupBy("path", "day")
        .agg(
            *(sum_or_zero(name).alias(name) for name in ("sales", "revenue")),
            count("is_start").alias("bounds"),
        )
    )
    running_window = Window.partitionBy("path").orderBy("day")
    window_columns = {}
    for name in ("sales", "revenue"):
        cumulative = F.sum(name).over(running_window)
        total = F.sum(name).over(Window.partitionBy("path"))
        window_columns |= {
            f"{name}_before": cumulative - col(name),
            f"{name}_after": total - cumulative,
            f"all_{name}": total,
        }
    boundary_totals = (
        daily.withColumns(window_columns)
        .filter(col("bounds") > 0)
        .select("path", "day", *window_columns)
    )

    is_start = col("is_start")
    sales_before = sum_or_zero("sales_before", is_start)
    sales_after = sum_or_zero("sales_after", ~is_start)
    return (
        lookup(bounds, boundary_totals, ["path", "day"])
        .groupBy("run_id")
        .agg(
            sales_before.alias("sales_before"),
            (F.max("all_sales") - sales_before - sales_after).alias("sales_inside"),
            sales_after.alias("sales_after"),
            F.sum(
                when(is_start, col("revenue_before")).otherwise(col("revenue_after"))
            ).alias("omitted_revenue"),
        )
    )


def run_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingest delay per location to help choose the refresh lookback window."""
    return measure_ingest_delay(get_dated_records(read_records(spark, data_dir)))


def run_missing_store_days(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Find consecutive days on which an active store has no records, which may indicate missing files."""
    return find_missing_store_days(
        get_dated_records(read_records(spark, data_dir)), period
    )


def run_date_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing dates from other sales in the same file. Unlike ingest dates, these are stable across reloads."""
    return impute_date_from_file(standardize(read_records(spark, data_dir)))


def run_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales count and revenue that each requested refresh's calendar would silently exclude."""
    runs = filter_valid_runs(read_refresh_runs(spark, data_dir))
    return with_double_amounts(
        compute_calendar_coverage(get_valid_sales(read_records(spark, data_dir)), runs)
    )
