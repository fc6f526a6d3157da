"""Fault injection helpers that simulate a driver crash just before a DDL statement."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

DDL_PATTERN = r"(CREATE|ALTER|DROP) "


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping(
    spark: SparkSession, after: int = 0, pattern: str = DDL_PATTERN
) -> Iterator[list[str]]:
    """Run the first ``after`` statements matching ``pattern`` and fail later matches. Yield the failed statements."""
    original_sql = spark.sql
    match_counter = count()
    failed_statements = []

    def patched_sql(statement: str, *args, **kwargs):
        if re.match(pattern, statement) and next(match_counter) >= after:
            failed_statements.append(statement)
            raise SimulatedCrash(statement)
        return original_sql(statement, *args, **kwargs)

    spark.sql = patched_sql
    try:
        yield failed_statements
    except Exception:
        if not failed_statements:
            raise
    finally:
        del spark.sql


def commit_statement_pattern(table_name: str) -> str:
    """Return a regex matching the statement that commits a write to the table."""
    return rf"(CREATE VIEW \S+\.{table_name} |ALTER VIEW \S+\.{table_name} AS)"
