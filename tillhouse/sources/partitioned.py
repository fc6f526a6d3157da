"""Write partitioned Parquet without sorting.

By default Spark sorts each task's rows by the partition columns before writing, even if there is only one partition.
The sort buffers them uncompressed in memory or spills to disk. Concurrent writers, one per partition, avoid this.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# A task that writes more partitions than this falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 40

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_active_writes: Counter[str] = Counter()


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output writers, unless the user has already configured them.

    Writes may overlap, so the setting is reference-counted and only unset when the last one finishes.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if (
            owns_setting := session_id in _active_writes
            or spark.conf.get(_OPEN_FILES, None) is None
        ):
            spark.conf.set(_OPEN_FILES, OPEN_FILES_PER_TASK)
            _active_writes[session_id] += 1
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _active_writes[session_id] -= 1
                if not _active_writes[session_id]:
                    del _active_writes[session_id]
                    spark.conf.unset(_OPEN_FILES)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    compression: str | None = None,
) -> None:
    """Append ``df`` to ``path`` as Parquet, partitioned by ``partition_cols``."""
    with _enable_concurrent_writers(df.sparkSession):
        df.write.mode("append").partitionBy(*partition_cols).parquet(
            path, compression=compression
        )
