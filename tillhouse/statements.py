"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

Each statement is in the ``sql`` folder next to its job's code, and the tests compare their results. ``${name}`` expands
to the common table expressions in ``_name.sql``. Jobs that return an estimate or a fitted model have no statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load a job's SQL and recursively expand its ``${name}`` placeholders."""
    template = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"_{match[1]}"), template
    )


def load_all_statements() -> dict[str, str]:
    return {name: load_statement(name) for name in _files() if not name.startswith("_")}
