"""Read CSV files whose headers may differ.

Spark's CSV reader maps every file to one schema by position, so a file with reordered columns is loaded with its values
swapped. This module reads lines as text and maps them to their own file's header, using a single query plan for any
number of distinct headers. For files that share a header, ``read_uniform_csv`` is simpler.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.delimited import (
    field_at,
    first_line,
    fold_name,
    fold_literal_name,
    is_blank,
    normalize_text,
    split_fields,
)
from tillhouse.functions.parsing import evaluate_once
from tillhouse.operators.joins import lookup
from tillhouse.sources.crowded_folders import (
    MAX_DRIVER_FILES,
    LargeFolderListing,
    is_large_folder,
)
from tillhouse.sources.folders import to_arrow_uri, qualify_path
from tillhouse.sources.scratch import materialize

CORRUPT_RECORD = "corrupt_record"
OTHER_FIELDS = "other_fields"

HEAD_BYTES = 256 * 1024
TINY_FILE_BYTES = 2 * 1024 * 1024
WHOLE_FILE_BYTES = 16 * 1024 * 1024
COMPRESSED_SUFFIXES = "gz|gzip|bz2|deflate|lz4|lzo|lzo_deflate|snappy|zst|zstd|br|xz"

# Target bytes per task and per-file open cost. By itself, Spark packs at most a few dozen files per task, however small.
_TASK_BYTES = 32 * 1024 * 1024
_OPENING_BYTES = 16 * 1024
_COMPRESSED_PATTERN = rf"(?i)\.(?:{COMPRESSED_SUFFIXES})\z"

_RESERVED_NAMES = (
    CORRUPT_RECORD,
    OTHER_FIELDS,
    "file_name",
    "ingest_datetime",
    "batch_id",
)
# Matches text that looks percent-encoded or would trigger Spark's variable substitution in a table definition.
_NEEDS_ESCAPE = re.compile(r"%(?=[0-9A-Fa-f]{2})|\$(?=\{)")


def encode_column_names(headers: Sequence[str]) -> list[str]:
    """Encode header names as stored column names. ``decode_column_name`` reverses the encoding.

    Most names are unchanged. Percent-encoding disambiguates a name that is reserved by the table, or that differs from
    an earlier name only in the case of non-ASCII letters.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match[0].encode())

    encoded_names = []
    used_names = set(_RESERVED_NAMES)
    for header in headers:
        name = _NEEDS_ESCAPE.sub(percent_encode, header)
        if name.lower() in used_names:
            name = re.sub(r"\A[^%]|[^\x00-\x7f]", percent_encode, name)
        used_names.add(name.lower())
        encoded_names.append(name)
    return encoded_names


def decode_column_name(encoded_name: str) -> str:
    return unquote(encoded_name)


class CsvFiles(ABC):
    """A set of CSV files. The first non-blank line of each file is its header."""

    carried: Sequence[str] = ()

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return one row per file with ``file_name`` and ``header``, an array of names or null if there is no header."""

    @abstractmethod
    def lines(self, per_file_columns: Mapping[str, Column] | None = None) -> DataFrame:
        """Return one row per data line with ``file_name``, ``header``, ``line_number`` and ``line``.

        ``per_file_columns`` adds expressions over ``header`` that are evaluated once per file instead of once per line.
        """

    def column_names(self, leading_columns: Sequence[str] = ()) -> list[str]:
        """Return ``leading_columns``, then all other header names by descending frequency. Empty names are ignored."""
        name = col("name")
        names_df = (
            self.headers().select(explode("header").alias("name")).filter(name != "")
        )
        name_counts_df = names_df.groupBy(fold_name(name)).agg(
            F.max(name).alias("name"), count("*").alias("files")
        )
        canonical_names = {
            fold_literal_name(column): column for column in leading_columns
        }
        for row in sorted(
            name_counts_df.collect(), key=lambda row: (-row.files, row.name)
        ):
            canonical_names.setdefault(fold_literal_name(row.name), row.name)
        return list(canonical_names.values())

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Return one row per data line, resolving ``columns`` by name against the header of the line's file.

        Matching is case-insensitive and uses the first match. Short lines are padded with nulls and long lines are
        truncated; both keep their raw text in ``corrupt_record``. Unrequested columns go in the ``other_fields`` map.
        """
        requested_names = lit([fold_literal_name(name) for name in columns]).cast(
            "array<string>"
        )
        header_names = transform("header", fold_name)
        other_names = array_except(header_names, array_append(requested_names, ""))
        lines_df = self.lines(
            {
                "_positions": transform(
                    requested_names, lambda name: array_position(header_names, name)
                ),
                "_width": size("header"),
                "_others": other_names,
                "_other_positions": transform(
                    other_names, lambda name: array_position(header_names, name)
                ),
            }
        ).withColumn("_fields", split_fields(col("line")))
        fields = col("_fields")
        encoded_names = encode_column_names(columns)
        other_values = transform(
            "_other_positions", lambda position: field_at(fields, position)
        )
        return lines_df.select(
            *(
                field_at(fields, col("_positions")[index]).alias(name)
                for index, name in enumerate(encoded_names)
            ),
            when(size("_others") > 0, map_from_arrays("_others", other_values)).alias(
                OTHER_FIELDS
            ),
            when(size(fields) != col("_width"), col("line")).alias(CORRUPT_RECORD),
            "file_name",
            *self.carried,
        )


class WholeFiles(CsvFiles):
    """CSV files loaded one per row, as ``file_name`` and ``content``. Parsing them requires no shuffle.

    A file's ``passthrough_columns`` are copied to each of its lines and records.
    """

    def __init__(
        self, files_df: DataFrame, passthrough_columns: Sequence[str] = ()
    ) -> None:
        self.carried = passthrough_columns
        text_df = files_df.select(
            "file_name",
            *passthrough_columns,
            evaluate_once(normalize_text(col("content"))).alias("_text"),
        )
        with_header_df = text_df.withColumn("_header_line", first_line(col("_text")))
        self._files = with_header_df.withColumn(
            "header", split_fields(col("_header_line"))
        )

    def headers(self) -> DataFrame:
        return self._files.select("file_name", "header")

    def lines(self, per_file_columns: Mapping[str, Column] | None = None) -> DataFrame:
        per_file_columns = {
            **{name: col(name) for name in self.carried},
            **(per_file_columns or {}),
        }
        files_df = self._files.withColumns(
            {"_lines": split("_text", "\n", -1), **per_file_columns}
        )
        exploded_df = files_df.withColumn(
            "_header_number", array_position("_lines", col("_header_line"))
        ).select(
            "file_name",
            "header",
            *per_file_columns,
            "_header_number",
            posexplode_outer("_lines").alias("_index", "line"),
        )
        return (
            exploded_df.withColumn("line_number", col("_index").cast("long") + 1)
            .filter(
                (col("line_number") > col("_header_number")) & ~is_blank(col("line"))
            )
            .select("file_name", "header", "line_number", "line", *per_file_columns)
        )


class SplitFiles(CsvFiles):
    """CSV files of any size, read in parallel by block. ``lines_df`` must come directly from ``scan_lines``."""

    def __init__(self, lines_df: DataFrame) -> None:
        # Materialize because the generated row IDs are only consistent within a single scan.
        self._lines = materialize(
            lines_df.withColumn("_row", monotonically_increasing_id())
        )
        header_candidate = when(~is_blank(col("line")), struct("_row", "line"))
        blocks_df = self._lines.groupBy("file_name", "block").agg(
            F.min("_row").alias("_first_row"),
            count("*").alias("_lines"),
            F.min(header_candidate).alias("_first"),
        )
        block_window = Window.partitionBy("file_name").orderBy("block")
        # Adding this offset to a row ID gives the row's line number within its file.
        line_offset = (
            F.sum("_lines").over(block_window) - col("_lines") - col("_first_row") + 1
        )
        first_nonblank = struct(
            (col("_first._row") + col("_shift")).alias("number"), col("_first.line")
        )
        header = F.min(when(col("_first").isNotNull(), first_nonblank)).over(
            Window.partitionBy("file_name")
        )
        self._blocks = materialize(
            blocks_df.withColumn("_shift", line_offset)
            .withColumn("_header", header)
            .select(
                "file_name",
                "block",
                "_shift",
                col("_header.number").alias("_header_number"),
                split_fields(col("_header.line")).alias("header"),
            )
        )

    def headers(self) -> DataFrame:
        return self._blocks.select("file_name", "header").distinct()

    def lines(self, per_file_columns: Mapping[str, Column] | None = None) -> DataFrame:
        per_file_columns = dict(per_file_columns or {})
        blocks_df = (
            self._blocks.withColumns(per_file_columns)
            if per_file_columns
            else self._blocks
        )
        return (
            lookup(self._lines, blocks_df, ["file_name", "block"])
            .withColumn("line_number", col("_row") + col("_shift"))
            .filter(
                (col("line_number") > col("_header_number")) & ~is_blank(col("line"))
            )
            .select("file_name", "header", "line_number", "line", *per_file_columns)
        )


def source_file() -> Column:
    """Return the full URI of each row's source file in a file scan."""
    return col("_metadata.file_path")


def scan_lines(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text scan with its source file and block offset."""
    return text_df.select(
        source_file().alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )


def _supports_direct_read(path: str) -> bool:
    """Return whether PyArrow can open the path directly. If only Spark can access it, files are read in full."""
    try:
        fs, fs_path = FileSystem.from_uri(to_arrow_uri(path))
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def _make_header_reader() -> Callable[[pa.NativeFile], bytes]:
    """Return a function that reads a file at least to the end of its header.

    It is a closure so that it can run on executors that do not have this library installed.
    """
    header_pattern = re.compile(rb"(?:\xef\xbb\xbf)?+[ \r\n]*+[^\r\n]++[\r\n]")

    def read_header(file):
        buffer = b""
        while not header_pattern.match(buffer) and (
            chunk := file.read(max(len(buffer), 4096))
        ):
            buffer += chunk
        return buffer

    return read_header


def _heads(listing_df: DataFrame) -> DataFrame:
    """Return each listed file's ``file_name`` and its ``content``, read at least to the end of the header."""
    read_header = _make_header_reader()

    def read_headers(batches):
        for batch in batches:
            contents = []
            for uri in batch["file_name"].to_pylist():
                fs, path = FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
                with fs.open_input_file(path) as file:
                    contents.append(read_header(file).decode(errors="replace"))
            yield batch.append_column("content", pa.array(contents, pa.string()))

    return listing_df.select(source_file().alias("file_name")).mapInArrow(
        read_headers, "file_name string, content string"
    )


def _is_small_uncompressed(whole_file_bytes: int) -> Column:
    """Return a predicate on ``path`` and ``length`` that matches small, uncompressed files."""
    return (col("length") <= whole_file_bytes) & ~col("path").rlike(_COMPRESSED_PATTERN)


class _Sizes(NamedTuple):
    """File listing statistics. ``compressed`` counts small compressed files, and ``large`` counts all large files."""

    files: int
    mean: float
    largest: int
    compressed: int
    large: int
    tasks: int

    @classmethod
    def of(cls, listing_df: DataFrame, whole_file_bytes: int) -> "_Sizes":
        parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
        is_large = col("length") > whole_file_bytes
        category_counts = count_if(
            ~_is_small_uncompressed(whole_file_bytes) & ~is_large
        ), count_if(is_large)
        stats = (
            listing_df.coalesce(parallelism)
            .agg(count("*"), avg("length"), F.max("length"), *category_counts)
            .first()
        )
        file_count, mean_bytes, *other_stats = (value or 0 for value in stats)
        return cls(
            file_count,
            mean_bytes,
            *other_stats,
            max(
                parallelism,
                ceil(file_count * (mean_bytes + _OPENING_BYTES) / _TASK_BYTES),
            ),
        )


def _to_whole_files(
    scan_df: DataFrame, content: Column, num_partitions: int
) -> WholeFiles:
    return WholeFiles(
        scan_df.select(
            source_file().alias("file_name"), content.alias("content")
        ).coalesce(num_partitions)
    )


def _read_large_or_compressed_files(
    spark: SparkSession, paths: str | list[str], stats: _Sizes, whole_file_bytes: int
) -> list[CsvFiles]:
    """Read the compressed and large files at or under ``paths`` as text. This makes Spark list the paths again."""
    is_small = col("_metadata.file_size") <= whole_file_bytes
    readers = []
    if stats.compressed:
        text_df = spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
        is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)
        readers.append(
            _to_whole_files(
                text_df.filter(is_small & is_compressed), col("value"), stats.tasks
            )
        )
    if stats.large:
        readers.append(
            SplitFiles(
                scan_lines(
                    spark.read.text(paths, recursiveFileLookup=True).filter(~is_small)
                )
            )
        )
    return readers


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class _CompositeCsvFiles(CsvFiles):
    """A union of several CSV readers. ``_headers`` covers the same files as ``_parts`` but may be cheaper to read."""

    _parts: list[CsvFiles]
    _headers: list[CsvFiles]

    def headers(self) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (reader.headers() for reader in self._headers)
        )

    def lines(self, per_file_columns: Mapping[str, Column] | None = None) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            (reader.lines(per_file_columns) for reader in self._parts),
        )


def scan_files(
    binary_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Select ``file_name``, ``path``, ``length`` and ``content`` from a batch or streaming binary file scan.

    Compressed and large files are not opened, so their ``content`` is null. ``ScannedFiles`` reads those.
    """
    is_small_uncompressed = (col("length") <= whole_file_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_PATTERN)
    metadata_columns = source_file().alias("file_name"), "path", "length"
    small_uncompressed_df = binary_df.filter(is_small_uncompressed).select(
        *metadata_columns, col("content").cast("string")
    )
    return small_uncompressed_df.unionByName(
        binary_df.filter(~is_small_uncompressed).select(*metadata_columns),
        allowMissingColumns=True,
    )


class ScannedFiles(_CompositeCsvFiles):
    """A bounded batch of rows from ``scan_files``.

    The lines of small, uncompressed files are not materialized, shuffled or sorted. ``names`` holds the ``file_name``
    of each file.
    """

    def __init__(
        self, files_df: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> None:
        spark = files_df.sparkSession
        is_small_uncompressed = _is_small_uncompressed(whole_file_bytes)
        listing_df = materialize(
            files_df.drop("content").coalesce(spark.sparkContext.defaultParallelism)
        )
        self.names = listing_df.select("file_name")
        stats = _Sizes.of(listing_df, whole_file_bytes)
        self._headers = self._parts = [
            WholeFiles(files_df.filter(is_small_uncompressed).coalesce(stats.tasks))
        ]
        if stats.compressed or stats.large:
            paths = [
                _escape_glob(row.path)
                for row in listing_df.filter(~is_small_uncompressed)
                .select("path")
                .collect()
            ]
            self._parts += _read_large_or_compressed_files(
                spark, paths, stats, whole_file_bytes
            )


class CsvFolder(_CompositeCsvFiles):
    """All files under a path, identified by their full URI. Small files are read whole and large files in blocks.

    To find the header of a small, uncompressed ``.csv`` file above ``head_bytes``, only its first lines are read. Spark
    collects every file listing on the driver, so one listing is reused for all scans. Only compressed and large files
    need another.

    A directory with more than ``driver_files`` entries is listed on the executors instead, and the listing is
    materialized as a table. Spark lists it only if PyArrow cannot open its filesystem, or if more than ``driver_files``
    of its files are compressed or large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
        head_bytes: int = HEAD_BYTES,
        driver_files: int = MAX_DRIVER_FILES,
    ) -> None:
        if is_large_folder(spark, path, driver_files):
            stats = self._open_in_tasks(spark, path, whole_file_bytes, driver_files)
        else:
            stats = self._scan(spark, path, whole_file_bytes, head_bytes)
        self.mean_file_bytes = stats.mean

    def _scan(
        self, spark: SparkSession, path: str, whole_file_bytes: int, head_bytes: int
    ) -> _Sizes:
        file_size = col("_metadata.file_size")
        file_name = col("_metadata.file_name")
        listing_df = spark.read.format("binaryFile").load(
            path, recursiveFileLookup=True
        )
        stats = _Sizes.of(listing_df.select("path", "length"), whole_file_bytes)
        is_small_uncompressed = (file_size <= whole_file_bytes) & ~file_name.rlike(
            _COMPRESSED_PATTERN
        )
        content = col("content").cast("string")
        other_readers = _read_large_or_compressed_files(
            spark, path, stats, whole_file_bytes
        )
        self._headers = self._parts = [
            _to_whole_files(
                listing_df.filter(is_small_uncompressed), content, stats.tasks
            ),
            *other_readers,
        ]
        if stats.largest > head_bytes and _supports_direct_read(
            qualify_path(spark, path)
        ):
            use_partial_read = file_size.between(
                head_bytes + 1, whole_file_bytes
            ) & lower(file_name).endswith(".csv")
            whole_file_reader = _to_whole_files(
                listing_df.filter(is_small_uncompressed & ~use_partial_read),
                content,
                stats.tasks,
            )
            self._headers = [
                whole_file_reader,
                WholeFiles(_heads(listing_df.filter(use_partial_read))),
                *other_readers,
            ]
        return stats

    def _open_in_tasks(
        self, spark: SparkSession, path: str, whole_file_bytes: int, driver_files: int
    ) -> _Sizes:
        listing = LargeFolderListing(spark, path)
        is_small_uncompressed = _is_small_uncompressed(whole_file_bytes)
        stats = _Sizes.of(listing.files, whole_file_bytes)
        paths = path
        if 0 < stats.compressed + stats.large <= driver_files:
            paths = [
                _escape_glob(listing.spark_path(row.path))
                for row in listing.files.filter(~is_small_uncompressed).collect()
            ]
        small_uncompressed_df = listing.files.filter(is_small_uncompressed)
        other_readers = _read_large_or_compressed_files(
            spark, paths, stats, whole_file_bytes
        )
        self._parts = [
            WholeFiles(
                listing.read(
                    small_uncompressed_df, stats.tasks, lambda file: file.read()
                )
            ),
            *other_readers,
        ]
        self._headers = [
            WholeFiles(
                listing.read(small_uncompressed_df, stats.tasks, _make_header_reader())
            ),
            *other_readers,
        ]
        return stats

    def balanced(self, records_df: DataFrame) -> DataFrame:
        """Rebalance this directory's records if needed to avoid writing small files.

        Each task reads a limited number of files, so tiny input files would produce tiny output files without a
        shuffle. Larger files fill their partitions and need no rebalancing.
        """
        return (
            records_df.hint("rebalance")
            if self.mean_file_bytes < TINY_FILE_BYTES
            else records_df
        )


def read_uniform_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | None = None,
    infer_schema: bool = False,
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read files that share one header with Spark's built-in CSV reader. A mismatched header fails the read.

    Malformed lines are padded or truncated, and ``corrupt_column`` keeps their raw text. Spark populates it reliably
    only when all columns are read, so materialize the result before selecting a subset of columns. Schema inference
    requires an extra pass over the data.
    """
    reader = spark.read.options(
        header=True, mode="PERMISSIVE", enforceSchema=False, escape='"'
    )
    reader = reader.option("recursiveFileLookup", True)
    schema = schema or reader.csv(path, inferSchema=infer_schema).schema
    if corrupt_column:
        schema = StructType(list(schema)).add(corrupt_column, StringType())
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path, schema=schema, inferSchema=False)
