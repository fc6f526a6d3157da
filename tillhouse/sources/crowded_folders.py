"""List and read directories with many files on the executors.

Spark's readers collect the name, size and location of every file on the driver. This module materializes the listing as
a table instead, so only aggregates reach the driver. It requires a filesystem that ``pyarrow.fs`` can open.
"""

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, udf

from tillhouse.sources.folders import to_arrow_uri, qualify_path
from tillhouse.sources.scratch import materialize_and_measure

MAX_DRIVER_FILES = 5_000

_BATCH_BYTES = 8 * 1024 * 1024
_SINK_LOG = "_spark_metadata"
# File names that Spark's readers skip, and characters that they escape in file URIs.
_HIDDEN_NAME_PATTERN = r"\A(?:\.|_[^=]*\Z)|\._COPYING_\Z"
_URI_ESCAPE_PATTERN = r"[^A-Za-z0-9_!.~'()*,;:$&+=/@\xa0-\U0010ffff-]|\s"


def _make_file_lister() -> Callable[[FileSystem, str], list[FileInfo]]:
    """Return a function that lists non-hidden files and subdirectories.

    It is a closure so that it can run on executors that do not have this library installed.
    """
    hidden_pattern = re.compile(_HIDDEN_NAME_PATTERN)

    def list_entries(fs, directory):
        visible_entries = (
            entry
            for entry in fs.get_file_info(FileSelector(directory))
            if not hidden_pattern.search(entry.base_name)
        )
        return [
            entry
            for entry in visible_entries
            if entry.is_file or entry.type.name == "Directory"
        ]

    return list_entries


def is_large_folder(
    spark: SparkSession, path: str, most: int = MAX_DRIVER_FILES
) -> bool:
    """Return whether ``path`` is a directory that PyArrow can open and that has more than ``most`` entries.

    Counting stops once the limit is exceeded. It runs on an executor because each directory is listed in full, and a
    single one may contain all the files. Empty files count too: Spark's readers collect them on the driver before
    skipping them.
    """
    uri = to_arrow_uri(qualify_path(spark, path))
    list_entries = _make_file_lister()

    def exceeds_limit(directory):
        pending_dirs, entry_count = [directory], 0
        try:
            executor_fs = FileSystem.from_uri(uri)[0]
            while pending_dirs and entry_count <= most:
                entries = list_entries(executor_fs, pending_dirs.pop())
                pending_dirs += (entry.path for entry in entries if not entry.is_file)
                entry_count += len(entries)
        except (OSError, pa.ArrowException):
            return False
        return entry_count > most

    try:
        fs, root = FileSystem.from_uri(uri)
        root_info, sink_log_info = fs.get_file_info([root, f"{root}/{_SINK_LOG}"])
    except (OSError, pa.ArrowException):
        return False
    # In streaming sink output, only files committed to the metadata log are valid, so leave the listing to Spark.
    if root_info.type != FileType.Directory or sink_log_info.type != FileType.NotFound:
        return False
    return (
        spark.range(1, numPartitions=1)
        .select(udf(exceeds_limit, "boolean")(lit(root)))
        .first()[0]
    )


class LargeFolderListing:
    """A recursive directory listing. ``files`` holds the ``path`` and ``length`` of each file that Spark would read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = qualify_path(spark, path).rstrip("/")
        self._uri = uri = to_arrow_uri(qualify_path(spark, path))
        self._root = FileSystem.from_uri(uri)[1].rstrip("/")
        list_entries = _make_file_lister()

        def list_directories(batches):
            fs = FileSystem.from_uri(uri)[0]
            for batch in batches:
                for directory in batch["path"].to_pylist():
                    if entries := list_entries(fs, directory):
                        lengths = pa.array(
                            [
                                entry.size if entry.is_file else None
                                for entry in entries
                            ],
                            pa.int64(),
                        )
                        yield pa.record_batch(
                            {
                                "path": [entry.path for entry in entries],
                                "length": lengths,
                            }
                        )

        is_dir, file_dfs = col("length").isNull(), []
        dirs_df = spark.range(1, numPartitions=1).select(
            lit(self._root or "/").alias("path")
        )
        dir_count = 1
        while dir_count:
            repartitioned_df = (
                dirs_df.repartition(
                    min(dir_count, spark.sparkContext.defaultParallelism)
                )
                if dir_count > 1
                else dirs_df
            )
            entries_df = repartitioned_df.mapInArrow(
                list_directories, "path string, length long"
            )
            level_df, metrics = materialize_and_measure(
                entries_df, folders=count_if(is_dir)
            )
            file_dfs.append(level_df.filter(col("length") > 0))
            dirs_df = level_df.filter(is_dir).select("path")
            dir_count = metrics["folders"]
        self.files = reduce(DataFrame.union, file_dfs)

    def spark_path(self, path: str) -> str:
        """Convert the ``path`` of a listed file to the fully qualified path that Spark uses."""
        return self._folder + path.removeprefix(self._root)

    def read(
        self,
        files_df: DataFrame,
        num_partitions: int,
        read_fn: Callable[[pa.NativeFile], bytes],
    ) -> DataFrame:
        """Read each file with ``read_fn``, returning its full URI as ``file_name`` and the text read as ``content``."""
        uri = self._uri
        qualified_root = self._folder
        root = self._root

        def read_files(batches):
            fs = FileSystem.from_uri(uri)[0]
            escape_pattern = re.compile(_URI_ESCAPE_PATTERN)
            for batch in batches:
                file_names, contents, buffered_bytes = [], [], 0
                for file_number, path in enumerate(batch["path"].to_pylist(), start=1):
                    with fs.open_input_file(path) as file:
                        contents.append(read_fn(file))
                    file_names.append(
                        escape_pattern.sub(
                            lambda match: quote(match[0]),
                            qualified_root + path.removeprefix(root),
                        )
                    )
                    buffered_bytes += len(contents[-1])
                    if buffered_bytes >= _BATCH_BYTES or file_number == len(batch):
                        yield pa.record_batch(
                            {
                                "file_name": file_names,
                                "content": pa.array(contents, pa.binary()),
                            }
                        )
                        file_names, contents, buffered_bytes = [], [], 0

        contents_df = (
            files_df.select("path")
            .repartition(num_partitions)
            .mapInArrow(read_files, "file_name string, content binary")
        )
        return contents_df.withColumn("content", col("content").cast("string"))
