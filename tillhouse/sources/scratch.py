"""Intermediate results, kept as Parquet in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts the lineage, survives the loss of executors, can be read column by column, and has a known size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.folders import OwnedFolder, qualify_path

WORK_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def generate_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared work folder. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(WORK_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {WORK_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, f"{folder}/{purpose}-{uuid4().hex}")


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit."""
    folder = OwnedFolder(spark, generate_work_path(spark, "scratch"))
    folder.remove_on_exit()
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def create_scratch_path(spark: SparkSession) -> str:
    """Create a folder with ``create_scratch_folder`` and return its path."""
    return create_scratch_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so that long-running jobs do not accumulate them."""
    scope_folders: list[OwnedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def scratch_made() -> Iterator[list[OwnedFolder]]:
    """Track the scratch folders created in the block, so that a loop can delete those from earlier iterations."""
    outer_folders, scope_folders = _scope.get(), []
    token = _scope.set(scope_folders)
    try:
        yield scope_folders
    finally:
        _scope.reset(token)
        if outer_folders is not None:
            outer_folders.extend(scope_folders)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch folder, and return a DataFrame that reads from it."""
    folder = create_scratch_path(rows.sparkSession)
    rows.write.mode("append").parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return aggregate metrics, observed during the write without an extra pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get
