"""Tests for the physical plan properties that matter most at scale."""

import re

import pytest

from tests.compare import collect_sorted_rows
from tillhouse.plans.layers import gold, silver
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.quality.cleaning_audit import draw_audit_sample, audit_repairs
from tillhouse.plans.reports.items import get_top_items
from tillhouse.settings import REPORT_PERIOD
from tillhouse.sources import scratch
from tillhouse.sources.datasets import read_records
from tillhouse.sources.scratch import materialize

# The JVM does not JIT-compile methods above this bytecode size, so they run many times slower.
MAX_JIT_METHOD_BYTES = 8_000


def explain_plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", explain_plan(df), re.MULTILINE))


def get_scanned_columns(df) -> set[str]:
    return {
        field.split(":")[0]
        for field in re.search(r"ReadSchema: struct<(.*)>", explain_plan(df))[1].split(
            ","
        )
    }


@pytest.fixture
def raw(spark, awkward_dir):
    return read_records(spark, awkward_dir)


def test_fact_sales_plan_has_no_shuffles_or_python_udfs(raw):
    facts = gold.fact_sales(silver.clean_sales(raw))
    assert count_shuffles(facts) == 0
    assert not re.search("Python|Cartesian|NestedLoop", explain_plan(facts))


def test_unused_columns_are_pruned(raw):
    assert get_scanned_columns(silver.build_record_histogram(raw)) == {
        "item",
        "price_per_unit",
    }
    cleaning_columns = {"item", "quantity", "price_per_unit", "total_spent"}
    assert get_scanned_columns(
        gold.dim_location(silver.clean_sales(raw))
    ) == cleaning_columns | {"location"}


def test_filter_on_parsed_column_does_not_reparse_it(raw):
    dated_df = (
        silver.get_dated_records(raw)
        .filter(REPORT_PERIOD.holds("transaction_date"))
        .select("transaction_date")
    )
    assert explain_plan(dated_df).count("RLIKE") == 1


def test_ingest_time_filter_is_pushed_down_through_cleaning(raw):
    for df in (silver.standardize(raw), silver.repair_records(raw)):
        recent_df = df.filter(
            "ingest_datetime >= TIMESTAMP_NTZ '2025-06-01' AND quantity > 0"
        )
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(ingest_datetime",
            explain_plan(recent_df),
        )


def test_cleaning_without_broadcast_scans_twice_and_matches_broadcast_result(
    configure, monkeypatch, raw
):
    broadcast_result = collect_sorted_rows(silver.repair_records(raw))
    materialized_plans = []
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def materialize_spy(df, *args):
        materialized_plans.append(explain_plan(df))
        return materialize(df, *args)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    repaired_df = silver.repair_records(raw)
    assert (
        sum(
            len(re.findall(r"Location: .*pos_records", plan))
            for plan in (*materialized_plans, explain_plan(repaired_df))
        )
        == 2
    )
    assert collect_sorted_rows(repaired_df) == broadcast_result


def test_rank_limits_are_applied_before_shuffle(raw):
    for ranked_df in (
        draw_audit_sample(silver.get_valid_sales(raw)),
        get_top_items(silver.clean_sales(raw)),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", explain_plan(ranked_df))


def test_generated_methods_stay_below_jit_size_limit(spark, configure, raw):
    configure({"spark.sql.adaptive.enabled": "false"})
    clean_df = silver.clean_sales(raw)
    summary_df = gold.sales_summary(
        gold.fact_sales(clean_df), dim_calendar(spark, REPORT_PERIOD)
    )
    for df in (clean_df, summary_df, audit_repairs(silver.repair_records(raw))):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
