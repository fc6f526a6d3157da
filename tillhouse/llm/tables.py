"""Readers for the corpus tables in a data directory, and column expressions shared by the operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.columns import column

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements. Never evaluates to null."""
    return forall(vector, lambda value: F.abs(value) < float("inf")).eqNullSafe(True)


def content_key(*columns: Column) -> Column:
    """Hash the columns into a 16-byte key. Unlike an id, it is never null and in practice only equal rows share it."""
    hex_hashes = (
        lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2)
    )
    return unhex(concat(*hex_hashes))


def as_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up shuffle files after each write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
