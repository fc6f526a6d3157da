"""Tests for running the corpus jobs from the command line."""

import pytest

from tests.llm.corpus import documents, edge_case_documents
from tillhouse.llm.__main__ import main
from tillhouse.llm.shards import read_training_order


def test_training_shards_requires_shards_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["training_shards", "--data", "anywhere"])
    assert "--shards" in capsys.readouterr().err


def test_job_applies_options_and_writes_output(spark, tmp_path):
    documents(spark, edge_case_documents()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shards = f"{tmp_path}/shards"
    output = f"{tmp_path}/slots"
    main(
        [
            "training_shards",
            "--data",
            str(tmp_path),
            "--shards",
            shards,
            "--key",
            "second pass",
            "--output",
            output,
        ]
    )
    slots = sorted(row.slot for row in spark.read.parquet(output).collect())
    assert slots and slots == list(range(len(list(read_training_order(shards)))))
    assert "second pass" in (tmp_path / "shards" / "manifest.json").read_text()
