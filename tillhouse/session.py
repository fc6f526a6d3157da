"""Spark session for the CLI. The library itself works in any session and requires none of these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Point-of-sale files are small. The default open cost of 4 MB would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # A refresh compiles more than the 100 generated classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so above this limit it is faster to skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Large enough to broadcast the master prices of about 700,000 items, which avoids shuffles during cleaning.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Streaming deduplication holds weeks of records in state, so the state store must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
