"""Load CSV files with differing headers into one table with inferred types, quarantining values of the wrong type."""

from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillhouse.columns import column
from tillhouse.functions.categories import MISSING_MARKERS
from tillhouse.functions.delimited import narrowest_type
from tillhouse.plans.intake.deliveries import unpivot_header_columns, get_header_columns
from tillhouse.sources.archive import unpack
from tillhouse.sources.csv_files import OTHER_FIELDS, CsvFolder
from tillhouse.sources.datasets import read_deliveries
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.warehouse import Table, Warehouse

TYPED_FILES = Table(
    "bronze",
    "typed_files",
    "All delivered files, with every column in its inferred type",
)
REJECTED_VALUES = Table(
    "bronze",
    "rejected_values",
    "Values that do not fit the type of their column, as written",
)

MIN_SHARE = Fraction(9, 10)

# Candidate types in order of precedence, each mapped to the narrowest value types it accepts.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}
_MARKER = "marker"
_COLUMN_SUMMARY_SCHEMA = (
    "struct<column_name: string, strict_type: string, stored_type: string, stored_values: bigint, null_values: bigint, "
    "number_sum: double, first_date: date, last_date: date>"
)


def _infer_column_type(counts: Mapping[str, int], min_share: Fraction) -> str:
    total = sum(counts.values())
    candidates = (
        name
        for name, dtypes in _COMPATIBLE_TYPES.items()
        if sum(counts.get(dtype, 0) for dtype in dtypes) >= min_share * total
    )
    return next(candidates, "string") if total else "string"


def load_typed(
    warehouse: Warehouse, source_path: str, min_share: Fraction | None = MIN_SHARE
) -> dict[str, str]:
    """Overwrite the typed and rejected-values tables, and return the strict type for each header.

    Each column gets the first type compatible with at least ``min_share`` of its values, excluding missing-value
    markers. If ``min_share`` is None, it gets its strict type, which is compatible with every value. Malformed lines
    and values never fail the load, and each row retains its source file name.
    """
    with scratch_scope():
        files = CsvFolder(warehouse.spark, source_path)
        raw_df = materialize(
            files.balanced(files.records(files.column_names()).drop(OTHER_FIELDS))
        )
        value = col("value")
        headers = get_header_columns(raw_df)
        unpivoted_df = raw_df.select(
            "file_name", unpivot_header_columns(raw_df)
        ).dropna(subset="value")
        type_counts = defaultdict(Counter)
        value_type = when(value.isin(*MISSING_MARKERS), _MARKER).otherwise(
            narrowest_type(value)
        )
        for header, name, count in (
            unpivoted_df.groupBy("column_name", value_type).count().collect()
        ):
            type_counts[header][name] = count

        strict_types = {
            header: _infer_column_type(type_counts[header], Fraction(1))
            for header in headers.values()
        }
        target_types = strict_types
        if min_share is not None:
            non_marker_counts = {
                header: type_counts[header]
                - Counter({_MARKER: type_counts[header][_MARKER]})
                for header in strict_types
            }
            target_types = {
                header: _infer_column_type(counts, min_share)
                for header, counts in non_marker_counts.items()
            }
        cast_types = {
            name: target_types[header]
            for name, header in headers.items()
            if target_types[header] != "string"
        }

        def is_compatible(raw_value: Column, type_name: str) -> Column:
            return narrowest_type(raw_value).isin(_COMPATIBLE_TYPES[type_name])

        is_rejected = lit(False)
        for type_name in set(cast_types.values()):
            has_target_type = col("column_name").isin(
                [header for header in target_types if target_types[header] == type_name]
            )
            is_rejected |= has_target_type & ~is_compatible(value, type_name)
        warehouse.replace(REJECTED_VALUES, unpivoted_df.filter(is_rejected))
        casts = {
            name: when(is_compatible(column(name), dtype), column(name).try_cast(dtype))
            for name, dtype in cast_types.items()
        }
        warehouse.replace(
            TYPED_FILES,
            raw_df.select(
                *(casts.get(name, column(name)).alias(name) for name in raw_df.columns)
            ),
        )
    return strict_types


def describe_typed(warehouse: Warehouse, strict_types: Mapping[str, str]) -> DataFrame:
    """Profile each column of the typed table: types, counts of stored, null and rejected values, and sum or date range."""
    typed_df = warehouse.read(TYPED_FILES)
    summary_exprs = []
    stored_types = dict(typed_df.dtypes)
    null_lit = lit(None)
    for name, header in get_header_columns(typed_df).items():
        value = column(name)
        type_name = stored_types[name]
        total = null_lit
        first_date = null_lit
        last_date = null_lit
        if type_name == "date":
            first_date, last_date = F.min(value), F.max(value)
        elif type_name == "double":
            total = F.sum(when(F.abs(value) < float("inf"), value))
        elif type_name != "string":
            total = F.sum(value.cast("decimal(38,0)"))
        metadata = map(lit, (header, strict_types[header], type_name))
        counts = F.count(value), count_if(value.isNull())
        summary_exprs.append(
            struct(*metadata, *counts, total, first_date, last_date).cast(
                _COLUMN_SUMMARY_SCHEMA
            )
        )
    summary_df = typed_df.agg(
        array(*summary_exprs).cast(f"array<{_COLUMN_SUMMARY_SCHEMA}>").alias("columns")
    ).select(inline("columns"))
    rejected_counts_df = (
        warehouse.read(REJECTED_VALUES)
        .groupBy("column_name")
        .agg(F.count("*").alias("rejected_values"))
    )
    joined_df = summary_df.join(rejected_counts_df, "column_name", "left").fillna(
        0, ["rejected_values"]
    )
    return joined_df.select(
        *summary_df.columns[:5], "rejected_values", *summary_df.columns[5:]
    )


def run_csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    min_share: Fraction | None = MIN_SHARE,
) -> DataFrame:
    """Load the delivered files into one typed table, quarantine rejected values, and return the column profile."""
    warehouse = warehouse or Warehouse.create(spark)
    return describe_typed(
        warehouse,
        load_typed(warehouse, unpack(read_deliveries(spark, data_dir)), min_share),
    )
