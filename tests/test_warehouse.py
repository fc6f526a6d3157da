"""Tests for stored tables and intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error
from tillhouse.sources import folders
from tillhouse.sources.scratch import materialize, scratch_scope, generate_work_path


def inject_failure(df):
    return df.filter(raise_error(col("id").cast("string")).isNull())


def local_files(folder: str) -> set[Path]:
    return set(Path(folder.removeprefix("file:")).rglob("*.parquet"))


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_files = materialize(outer_df).inputFiles()
    assert inner_files and not any(folders.exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.OwnedFolder(spark, str(tmp_path))


def test_work_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        generate_work_path(cluster_session, "scratch")
