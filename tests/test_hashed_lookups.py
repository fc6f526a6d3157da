"""Tests for joins against lookup tables too large to broadcast. The data is synthetic."""

from tests.compare import assert_rows
from tests.inputs import record
from tests.test_plans import explain_plan
from tillhouse.operators import joins


def test_lookup_falls_back_to_sort_merge_join_when_table_is_too_large_to_hash(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "HASHED_TABLE_BYTES", 10)
    joined = joins.lookup(
        spark.range(3), spark.range(2).selectExpr("id", "id + 5 AS value"), ["id"]
    )
    assert "SortMergeJoin" in explain_plan(joined)
    assert_rows(joined, [(0, 5), (1, 6), (2, None)])
