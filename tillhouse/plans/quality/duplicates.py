"""Deduplicate transactions and detect redelivered files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, struct, xxhash64

from tillhouse.columns import SALE_COLUMNS, VALUE_COLUMNS, with_double_amounts
from tillhouse.functions.amounts import sum_or_zero
from tillhouse.functions.categories import is_present
from tillhouse.functions.dates import epoch_seconds
from tillhouse.functions.parsing import parse_money
from tillhouse.operators.joins import LookupTable, lookup
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """Return the latest ingested record for each transaction id, with its ``copies`` and ``variants`` counts.

    Ties are broken by the value columns in ascending order, nulls last. Records without a usable id are all retained
    because they may be distinct sales. Duplicates are found by shuffling only the ids, and only their records are
    processed further. The remaining steps are aggregations, so a heavily skewed id is reduced map-side.
    """
    id_counts = (
        raw.filter(is_present(col("transaction_id")))
        .groupBy("transaction_id")
        .agg(count("*").alias("_records"))
    )
    duplicate_ids = LookupTable(
        id_counts.filter(col("_records") > 1), ["transaction_id"], col("_records")
    )
    flagged = duplicate_ids.attach(raw.select(*SALE_COLUMNS, "ingest_datetime"))
    is_duplicate = col("_records").isNotNull()
    variants = (
        flagged.filter(is_duplicate)
        .groupBy(SALE_COLUMNS)
        .agg(
            F.max("ingest_datetime").alias("ingest_datetime"),
            count("*").alias("copies"),
        )
    )
    sort_keys = [(-epoch_seconds(col("ingest_datetime"))).alias("age")]
    for name in VALUE_COLUMNS:
        sort_keys += [col(name).isNull().alias(f"no_{name}"), col(name)]
    latest = variants.groupBy("transaction_id").agg(
        F.min(struct(*sort_keys, "ingest_datetime")).alias("kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
    )
    latest_columns = (f"kept.{name}" for name in (*VALUE_COLUMNS, "ingest_datetime"))
    default_count = lit(1).cast("long")
    non_duplicates = (
        flagged.filter(~is_duplicate)
        .drop("_records")
        .withColumns({"copies": default_count, "variants": default_count})
    )
    return latest.select(
        "transaction_id", *latest_columns, "copies", "variants"
    ).unionByName(non_duplicates)


def _content_fingerprint() -> Column:
    """Aggregate sales into a 128-bit fingerprint. Summing row hashes ignores order but is sensitive to duplicates."""
    # xxhash64 skips nulls, so without these flags a value shifted to an adjacent column could give the same hash.
    null_flags = [col(name).isNull() for name in SALE_COLUMNS]
    hashes = (xxhash64(lit(seed), *null_flags, *SALE_COLUMNS) for seed in (1, 2))
    return concat_ws(
        ":", count("*"), *(F.sum(row_hash.cast("decimal(28,0)")) for row_hash in hashes)
    )


def find_redelivered_files(raw: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's sales, with the original file name and double-counted revenue."""
    files = materialize(
        raw.groupBy("file_name").agg(
            _content_fingerprint().alias("fingerprint"),
            F.min("ingest_datetime").alias("time"),
            count("*").alias("records"),
            sum_or_zero(parse_money(col("total_spent"))).alias("repeated_revenue"),
        )
    )
    groups = files.groupBy("fingerprint").agg(
        F.min(struct("time", "file_name"))["file_name"].alias("original_file"),
        count("*").alias("files"),
    )
    matched = lookup(
        files, groups.filter(col("files") > 1).drop("files"), ["fingerprint"]
    )
    duplicates = matched.filter(col("file_name") != col("original_file"))
    return duplicates.select(
        "file_name", "original_file", "records", "repeated_revenue"
    )


def run_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest record for each transaction id and report which ids have conflicting duplicates."""
    return dedupe_transactions(read_records(spark, data_dir))


def run_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate an earlier file under another name."""
    return with_double_amounts(find_redelivered_files(read_records(spark, data_dir)))
