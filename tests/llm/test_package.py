"""Check that no other library module imports ``tillhouse.llm`` and that its executor code runs without the library."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import tillhouse
from tillhouse.llm import repeats, shards, top_k, toxicity


def test_other_modules_do_not_import_llm_package():
    root = Path(tillhouse.__file__).parent
    non_llm_paths = (
        path for path in root.rglob("*.py") if root / "llm" not in path.parents
    )
    assert not [
        path
        for path in non_llm_paths
        if "tillhouse.llm" in path.read_text(encoding="utf-8")
    ]


def test_executor_code_unpickles_without_library_installed(vocabulary):
    model = toxicity.fit_on_texts(pa.array(["a b", "a c"]), np.array([0.0, 1.0]))
    search = top_k.TopKSearch(1, np.eye(2), 1)
    permutation = shards.FeistelPermutation(5, "key")
    task_objects = (
        vocabulary,
        model,
        search,
        permutation,
        repeats.TextChunker(8, 4),
        repeats._make_match_marker(8, 100),
    )
    script = "import pickle, sys; sys.modules['tillhouse'] = None; print(pickle.load(sys.stdin.buffer)[0].encode('a'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        capture_output=True,
    )
    assert result.stdout.strip() == b"[64]", result.stderr
