"""File system helpers. They use the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import re
from collections.abc import Sequence
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority and no trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to a ``pyarrow.fs`` URI, for tasks that open files directly."""
    return quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@")


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    """Return the ``FileStatus`` of each path matching a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    return bool(_glob_status(spark, pattern))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of a folder's direct children, or an empty list if the folder does not exist."""
    return glob_paths(spark, f"{folder}/*")


def get_last_child(spark: SparkSession, folder: str) -> str | None:
    """Return the last child path in sort order, if any, without fetching the others from the JVM."""
    statuses = _glob_status(spark, f"{folder}/*")
    return statuses[-1].getPath().toString() if statuses else None


def data_files(
    spark: SparkSession, folder: str | list[str], *, recursive: bool = False
) -> DataFrame:
    """List the ``path`` and ``length`` of the files under one or more folders, without opening them.

    Subfolders are inferred as partition columns unless ``recursive`` is set.
    """
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=recursive)
    return files.drop("content", "modificationTime")


class OwnedFolder:
    """A folder newly created by this process. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def move(self, child: str, target: str) -> None:
        """Move ``child`` to ``target``. Both paths are relative to this folder."""
        source, destination = (
            self._location.suffix(f"/{name}") for name in (child, target)
        )
        if not self._system.rename(source, destination):
            raise OSError(
                f"could not move {source.toString()} to {destination.toString()}"
            )

    def remove(self, child: str = "") -> None:
        """Recursively delete this folder, or only ``child`` if given."""
        hadoop_path = self._location.suffix(f"/{child}")
        self._system.cancelDeleteOnExit(hadoop_path)
        self._system.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)
