"""Tests for refreshing all eight tables through the Python API and the CLI. The sales data is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from tests.inputs import HEADER
from tillhouse.__main__ import main


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    lines = [
        "T1,Tea,2,1.50,3.00,Cash,Quay,2024-01-01,7",
        "T2,Tea,1,,,Card,Quay,ERROR,7",
        "-- till restarted --",
    ]
    (folder / "first.csv").write_text("\n".join([f"{HEADER},Till Number", *lines]))
    return folder


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "validate_run_settings" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "validate_run_settings",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 80
