"""Check that the rollup expands monthly aggregates rather than item-level rows. The sales data is synthetic."""

import re
from datetime import date

from tests.compare import assert_rows
from tests.test_plans import explain_plan
from tillhouse.plans.reports.totals import sales_rollup

SCHEMA = "transaction_id string, location string, item string, transaction_date date, quantity int, total_spent int"


def test_rollup_counts_distinct_items_without_expanding_item_rows(spark):
    sales = [
        ("Quay", "Tea", 2024, 1),
        ("Quay", "Tea", 2024, 2),
        ("Quay", "Tea", 2025, 1),
        ("Park", "Bun", 2024, 2),
    ]
    rows = [
        ("T", location, item, date(year, month, 9), 1, 1)
        for location, item, year, month in sales
    ]
    totals = sales_rollup(spark.createDataFrame(rows, SCHEMA))
    assert_rows(
        totals.filter("location IS NULL AND month IS NULL").select(
            "time_level", "year", "distinct_items"
        ),
        [
            ("all", None, 2),
            ("year", 2024, 2),
            ("year", 2025, 1),
            ("quarter", 2024, 2),
            ("quarter", 2025, 1),
        ],
    )
    expand_node = re.search(r"Expand .*year#.*", explain_plan(totals, "simple"))[0]
    assert not re.search(r"\bitem#", expand_node)
