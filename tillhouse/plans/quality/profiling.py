"""Profile data quality issues in raw records by column, value and source file."""

import operator
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    left,
    length,
    lit,
    struct,
    substring_index,
    when,
)

from tillhouse.columns import SALE_COLUMNS
from tillhouse.functions.amounts import safe_divide, sum_or_zero
from tillhouse.functions.categories import MISSING_MARKERS, is_present
from tillhouse.functions.parsing import PARSERS, evaluate_once
from tillhouse.operators.joins import lookup
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize


def has_invalid_fields() -> Column:
    """Return whether a raw record has a missing or unparseable quantity, price, total or date."""
    return reduce(
        operator.or_, (parse(col(name)).isNull() for name, parse in PARSERS.items())
    )


def get_parent_folder(file_name: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return left(
        file_name, length(file_name) - length(substring_index(file_name, "/", -1))
    )


def value_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values per column, flagging unparseable ones as ``junk`` unless they are nulls or missing-value markers.

    Values are aggregated first, so each distinct value is validated only once.
    """
    unpivoted = raw.unpivot([], list(columns), "column_name", "raw_value")
    counts = unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("occurrences")
    )
    value = col("raw_value")
    parse_failures = (
        (col("column_name") == name) & parse(value).isNull()
        for name, parse in PARSERS.items()
    )
    return counts.withColumn(
        "junk", evaluate_once(is_present(value) & reduce(operator.or_, parse_failures))
    )


def profile_columns(
    raw: DataFrame, columns: Sequence[str] = tuple(SALE_COLUMNS)
) -> DataFrame:
    """Return each column's null, marker, unparseable, padded and distinct value counts, maximum length and mode."""
    value = col("raw_value")
    count = col("occurrences")
    column_names = raw.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    mode = F.min(when(value.isNotNull(), struct((-count).alias("negated"), value)))
    # collect_set makes Spark use object hash aggregation for these few groups. Otherwise, the string in ``mode`` would
    # force a sort of all distinct values in each task.
    lengths = collect_set(length(value))
    return (
        value_counts(raw, columns)
        .unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero(count, value.isNull()).alias("null_values"),
            sum_or_zero(count, value.isin(*MISSING_MARKERS)).alias("marker_values"),
            sum_or_zero(count, col("junk")).alias("unreadable_values"),
            sum_or_zero(count, value.startswith(" ") | value.endswith(" ")).alias(
                "padded_values"
            ),
            F.count(value).alias("distinct_values"),
            array_max(lengths).alias("max_length"),
            mode["raw_value"].alias("top_value"),
            (-mode["negated"]).alias("top_count"),
        )
    )


def find_frequent_invalid_values(
    raw: DataFrame, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return exact counts of the values that account for at least ``min_share`` of their column's parse failures."""
    invalid_counts = value_counts(raw, list(PARSERS)).filter("junk").drop("junk")
    column_totals = invalid_counts.groupBy("column_name").agg(
        F.sum("occurrences").alias("junk_values")
    )
    is_frequent = (
        col("occurrences") * min_share.denominator
        >= col("junk_values") * min_share.numerator
    )
    return invalid_counts.join(broadcast(column_totals), "column_name").filter(
        is_frequent
    )


def build_file_scorecard(
    raw: DataFrame, min_records: int = 5, factor: int = 2
) -> DataFrame:
    """Compute each file's invalid record rate.

    A file is flagged if it has at least ``min_records`` records and its rate exceeds ``factor`` times its folder's.
    """
    counts = raw.groupBy("file_name").agg(
        F.count("*").alias("records"), count_if(has_invalid_fields()).alias("damaged")
    )
    files = materialize(
        counts.withColumn("folder", get_parent_folder(col("file_name")))
    )
    folder_totals = files.groupBy("folder").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("records", "damaged"))
    )
    # Compare rates by cross-multiplying the counts. Use decimals because the products can overflow 64 bits.
    record_count = col("records").cast("decimal(19,0)")
    invalid_count = col("damaged").cast("decimal(19,0)")
    exceeds_threshold = (
        invalid_count * col("all_records") > record_count * col("all_damaged") * factor
    )
    return lookup(files, folder_totals, ["folder"]).select(
        "file_name",
        "folder",
        "records",
        "damaged",
        safe_divide("damaged", "records").alias("damage_rate"),
        safe_divide("all_damaged", "all_records").alias("folder_rate"),
        ((record_count >= min_records) & exceeds_threshold).alias("flagged"),
    )


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sale column: nulls, missing-value markers, unparseable and padded values, and the mode."""
    return profile_columns(read_records(spark, data_dir))


def run_frequent_junk_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unparseable amounts and dates, as candidates for new missing-value markers or formats."""
    return find_frequent_invalid_values(read_records(spark, data_dir))


def run_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid record rates by source file and flag uploads whose rate is well above their folder's."""
    return build_file_scorecard(read_records(spark, data_dir))
