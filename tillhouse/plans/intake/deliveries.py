"""Inspect delivered CSV files: validate headers, infer column types, quarantine malformed lines and merge schemas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode_outer,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from tillhouse.columns import SALE_HEADERS, column
from tillhouse.functions.delimited import (
    common_type,
    field_at,
    fold_name,
    fold_literal_name,
    narrowest_type,
    split_fields,
)
from tillhouse.sources.archive import unpack
from tillhouse.sources.csv_files import (
    CORRUPT_RECORD,
    OTHER_FIELDS,
    CsvFiles,
    CsvFolder,
    WholeFiles,
    decode_column_name,
)
from tillhouse.sources.datasets import read_deliveries
from tillhouse.sources.warehouse import Table, Warehouse

MALFORMED_LINES = Table(
    "bronze",
    "malformed_lines",
    "Lines with more or fewer fields than their file's header",
)
WELL_FORMED_LINES = Table(
    "bronze", "well_formed_lines", "Lines with as many fields as their file's header"
)
MERGED_FILES = Table(
    "bronze",
    "merged_files",
    "All delivered files, with every column that any of them has",
)

_CELL_SCHEMA = "struct<column_name: string, value: string>"


def check_headers(
    files: CsvFiles, expected: Sequence[str] = tuple(SALE_HEADERS.values())
) -> DataFrame:
    """Compare each header with the expected names, ignoring case. A duplicate name counts as an extra column."""
    names, missing = col("names"), col("absent")
    extra_count = size(names) - (len(expected) - size(missing))
    status = (
        when(col("header").isNull(), "empty")
        .when(size(missing) > 0, "missing")
        .when(extra_count > 0, "extra")
        .when(names != lit([fold_literal_name(name) for name in expected]), "reordered")
        .otherwise("ok")
    )
    return (
        files.headers()
        .withColumn("names", coalesce(transform("header", fold_name), array()))
        .withColumn(
            "absent",
            F.filter(
                lit(list(expected)),
                lambda name: ~array_contains(names, fold_name(name)),
            ),
        )
        .select(
            "file_name",
            status.alias("status"),
            size(missing).alias("missing_columns"),
            extra_count.alias("extra_columns"),
            get(missing, 0).alias("first_missing"),
        )
    )


def infer_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type of each column in each file. One unparseable value makes a column fall back to text."""
    lines = files.lines().withColumn("fields", split_fields(col("line")))
    cells = lines.select(
        "file_name", "fields", posexplode_outer("header").alias("index", "column_name")
    )
    values = cells.withColumn("value", field_at(col("fields"), col("index") + 1))
    keys = ["file_name", "index", "column_name"]
    counts = values.groupBy(*keys, narrowest_type(col("value")).alias("type")).agg(
        count("value").alias("values")
    )
    # Include the columns of files that have a header but no data lines.
    header_columns = files.headers().select(
        "file_name", posexplode("header").alias("index", "column_name")
    )
    return (
        counts.unionByName(
            header_columns.withColumn("values", lit(0)), allowMissingColumns=True
        )
        .groupBy(keys)
        .agg(
            collect_set("type").alias("types"), F.sum("values").alias("non_null_values")
        )
        .select(
            "file_name",
            (col("index") + 1).alias("column_position"),
            "column_name",
            common_type(col("types")).alias("inferred_type"),
            "non_null_values",
        )
    )


def quarantine_lines(warehouse: Warehouse, files: CsvFiles) -> DataFrame:
    """Write well-formed and malformed lines to separate tables, with line numbers, and return the malformed ones."""
    lines = files.lines().select(
        "file_name",
        "line_number",
        size("header").alias("expected_fields"),
        size(split_fields(col("line"))).alias("found_fields"),
        "line",
    )
    is_well_formed = col("expected_fields") == col("found_fields")
    warehouse.replace(
        WELL_FORMED_LINES,
        lines.filter(is_well_formed).select("file_name", "line_number", "line"),
    )
    return warehouse.replace(
        MALFORMED_LINES,
        lines.filter(~is_well_formed).withColumnRenamed("line", CORRUPT_RECORD),
    )


def get_header_columns(merged: DataFrame) -> dict[str, str]:
    """Map each header-derived column of a merged table to its lowercase header name."""
    metadata_cols = (OTHER_FIELDS, CORRUPT_RECORD, "file_name")
    return {
        name: fold_literal_name(decode_column_name(name))
        for name in merged.columns
        if name not in metadata_cols
    }


def unpivot_header_columns(merged: DataFrame) -> Column:
    """Return an expression that unpivots a merged table's header-derived columns into ``column_name`` and ``value``."""
    cells = (
        struct(lit(header), column(name))
        for name, header in get_header_columns(merged).items()
    )
    return inline(
        array(*(cell.cast(_CELL_SCHEMA) for cell in cells)).cast(
            f"array<{_CELL_SCHEMA}>"
        )
    )


def describe_merged(merged: DataFrame, files: CsvFiles) -> DataFrame:
    """Profile each column of a merged table: count the files that have it and its non-null, null and distinct values."""
    cells = merged.select(unpivot_header_columns(merged))
    value_stats = (
        cells.filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("non_null_values"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    header_names = array_remove(array_distinct(transform("header", fold_name)), "")
    headers = (
        files.headers()
        .select(explode_outer(header_names).alias("column_name"))
        .dropna()
    )
    return (
        headers.groupBy("column_name")
        .agg(count("*").alias("files"))
        .join(value_stats, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "files",
            "non_null_values",
            (merged.count() - col("non_null_values")).alias("null_values"),
            "distinct_values",
        )
    )


def run_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file's header is as expected or has reordered, extra or missing columns."""
    return check_headers(WholeFiles(read_deliveries(spark, data_dir)))


def run_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema, to show where invalid values turn numeric and date columns into text."""
    return infer_types(WholeFiles(read_deliveries(spark, data_dir)))


def run_csv_corrupt_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine malformed lines with their text and line number, so that their senders can fix them."""
    return quarantine_lines(
        warehouse or Warehouse.create(spark),
        WholeFiles(read_deliveries(spark, data_dir)),
    )


def run_csv_merge_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge files with different headers into one table, matching columns by name, and profile its columns."""
    warehouse = warehouse or Warehouse.create(spark)
    files = CsvFolder(spark, unpack(read_deliveries(spark, data_dir)))
    merged = warehouse.replace(
        MERGED_FILES, files.balanced(files.records(files.column_names()))
    )
    return describe_merged(merged, files)
