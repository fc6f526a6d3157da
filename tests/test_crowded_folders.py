"""Test that folders with many files are listed and read on executors. All files, valid or malformed, are synthetic."""

import gzip
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameReader

from tests.compare import collect_sorted_rows
from tillhouse.sources.crowded_folders import MAX_DRIVER_FILES, is_large_folder
from tillhouse.sources.csv_files import CsvFolder

FILES = {
    "top.csv": b"\xef\xbb\xbf \r\nu,v\r\n1,2\r3\n",
    "a b/c+d%20#?&=;[1].csv": b"V,u,w\n4,5,6",
    "a b/deep/é ^|.txt": b"u\n\xf1\n",
    "_day=1/only header.csv": b"x",
    "blank.csv": b"\n\n",
    "empty.csv": b"",
    "z/{packed}.csv.gz": gzip.compress(b"u\n7\n"),
    "z/large *.csv": b"u\n" + b"8\n" * 100,
    **{
        name: b"hidden\n9\n"
        for name in (
            "_a.csv",
            ".a.csv",
            "a.csv._COPYING_",
            "_temporary/a.csv",
            ".git/a.csv",
        )
    },
}


@pytest.mark.parametrize("driver_files", [1, 3])
def test_distributed_reader_matches_native_spark_reader(spark, tmp_path, driver_files):
    for name, content in FILES.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    folder = f"{tmp_path}/in box/"
    distributed = CsvFolder(spark, folder, 100, driver_files=driver_files)
    native = CsvFolder(spark, folder, 100)
    assert is_large_folder(spark, folder, driver_files) and not is_large_folder(
        spark, folder
    )
    assert collect_sorted_rows(distributed.headers()) == collect_sorted_rows(
        native.headers()
    )
    assert collect_sorted_rows(distributed.lines()) == collect_sorted_rows(
        native.lines()
    )
    assert distributed.mean_file_bytes == native.mean_file_bytes


def test_large_folder_is_not_listed_on_driver(spark, tmp_path, monkeypatch):
    for i in range(MAX_DRIVER_FILES + 1):
        (tmp_path / str(i % 40)).mkdir(exist_ok=True)
        (tmp_path / f"{i % 40}/{i}.csv").write_text(f"u\n{i}\n")
    for method_name in ("load", "text"):
        monkeypatch.setattr(
            DataFrameReader,
            method_name,
            lambda *_, **__: pytest.fail("Spark was asked to list the folder"),
        )
    csv_folder = CsvFolder(spark, str(tmp_path))
    rows = csv_folder.records(csv_folder.column_names()).select("u").collect()
    assert sorted(int(row.u) for row in rows) == list(range(MAX_DRIVER_FILES + 1))


def test_globs_single_files_and_streaming_output_use_native_listing(spark, tmp_path):
    (tmp_path / "a.csv").write_text("u\n1\n")
    assert is_large_folder(spark, str(tmp_path), 0)
    assert not is_large_folder(spark, f"{tmp_path}/*.csv", 0) and not is_large_folder(
        spark, f"{tmp_path}/a.csv", 0
    )
    (tmp_path / "_spark_metadata").mkdir()
    assert not is_large_folder(spark, str(tmp_path), 0)


def test_executor_code_unpickles_without_library_installed(
    spark, tmp_path, monkeypatch
):
    def spy_map_in_arrow(df, func, schema):
        captured_funcs.append(func)
        return original_map_in_arrow(df, func, schema)

    dataframe_cls = type(spark.range(0))
    captured_funcs = []
    original_map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    (tmp_path / "a.csv").write_text("u\n1\n")
    for driver_files in (0, 1):
        CsvFolder(spark, str(tmp_path), head_bytes=1, driver_files=driver_files)
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    assert len(captured_funcs) == 4
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(captured_funcs),
        check=True,
    )
