"""Check that folders, including flat ones, are listed only on executors. The files are synthetic."""

import os

import pytest
from pyarrow.fs import FileSelector
from tillhouse.sources import crowded_folders
from tillhouse.sources.crowded_folders import is_large_folder

CONTENTS = {
    "a.csv": "Item,Quantity,Price Per Unit,Transaction Date\nTea,2,1.5,2024-03-01\nTea,1\n",
    "b.csv": "quantity,Item,Total Spent\r\n3,Pie,9.0\r\n",
}


def forbid_driver_listing(monkeypatch) -> None:
    driver_pid = os.getpid()

    def executor_only_selector(folder):
        if os.getpid() == driver_pid:
            raise AssertionError(f"the driver listed {folder}")
        return FileSelector(folder)

    monkeypatch.setattr(crowded_folders, "FileSelector", executor_only_selector)


def test_visible_entries_are_counted_on_an_executor(spark, tmp_path, monkeypatch):
    (tmp_path / "late").mkdir()
    for name in ("a.csv", "b.csv", "late/c.csv", "_hidden.csv"):
        (tmp_path / name).write_text("u\n1\n")
    forbid_driver_listing(monkeypatch)
    assert [
        is_large_folder(spark, str(tmp_path), threshold) for threshold in (0, 3, 4)
    ] == [True, True, False]


def test_falls_back_to_spark_when_executor_listing_fails(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("u\n1\n")
    monkeypatch.setattr(
        crowded_folders,
        "FileSelector",
        lambda folder: FileSelector(f"{folder}/missing"),
    )
    assert not is_large_folder(spark, str(tmp_path), 0)
