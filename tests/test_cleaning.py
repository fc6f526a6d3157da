"""Test cleaning, repair and the star schema on hand-written synthetic sales that cover every outcome."""

import csv
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from math import trunc

import numpy as np
import pytest
from pyspark.sql.functions import col, count, count_if, to_date

from tests.compare import assert_rows, collect_sorted_rows
from tests.inputs import NOON, make_dataframe, record
from tillhouse.columns import SALE_COLUMNS, with_double_amounts
from tillhouse.plans.layers import gold, silver
from tillhouse.plans.layers.calendar import dim_calendar
from tillhouse.plans.quality.precision import measure_float_drift
from tillhouse.settings import REPORT_PERIOD, Period

SALES = """\
T01,Coffee,2,2.0,4.0,Cash,In-store,2024-01-01
T02, Coffee ,1,3.0,3.0,Card,Takeaway,2024-01-06
T03,Coffee,3,ERROR,6.0,ERROR,UNKNOWN,2024-01-08
T04,Coffee,2,,UNKNOWN,,,2024-01-15
T05,Tea,4,1.5,ERROR,Cash,In-store,2024-02-29
T05,Tea,4,1.5,ERROR,Cash,In-store,2024-02-29
T06,Tea,UNKNOWN,1.5,4.0,Cash,In-store,2024-02-29
T07,Tea,,,3.0,Card,Takeaway,ERROR
T08,ERROR,3,,10.0,Cash,In-store,2024-12-25
T09,,1,5.0,5.0,Cash,In-store,2023-12-31
T10,Tea,ERROR,1.5,,Cash,In-store,2024-03-01
T11,UNKNOWN,2,,,Cash,In-store,2024-03-01
T12,UNKNOWN,,,8.0,Cash,In-store,2024-03-01
T13,UNKNOWN,0,,5.0,Cash,In-store,2024-03-01
T14,Water,,0,0,Cash,In-store,2024-03-01
T15,Cookie,,1.1,3.3,Cash,In-store,2024-03-02
T16,error,2,2.0,9.0, ERROR,In-store,2024-03-01
,Tea,-1,1.5,-1.5,Cash,In-store,2024-03-01
"""


@pytest.fixture(scope="module")
def raw(spark):
    rows = csv.reader(SALES.splitlines())
    return make_dataframe(
        spark,
        [
            record(**{name: text or None for name, text in zip(SALE_COLUMNS, row)})
            for row in rows
        ],
    )


@pytest.fixture(scope="module")
def clean(raw):
    return silver.clean_sales(raw, at=NOON)


def test_master_prices_are_lower_medians_including_dropped_records(raw):
    expected = [
        ("Coffee", 2.0),
        ("Cookie", 1.1),
        ("Tea", 1.5),
        ("Water", 0.0),
        ("error", 2.0),
    ]
    assert_rows(with_double_amounts(silver.item_prices(raw)), expected)


def test_clean_sales(clean):
    assert_rows(
        with_double_amounts(clean.select(SALE_COLUMNS)),
        [
            ("T01", "Coffee", 2, 2.0, 4.0, "Cash", "In-store", date(2024, 1, 1)),
            ("T02", "Coffee", 1, 3.0, 3.0, "Card", "Takeaway", date(2024, 1, 6)),
            ("T03", "Coffee", 3, 2.0, 6.0, "Unknown", "Unknown", date(2024, 1, 8)),
            ("T04", "Coffee", 2, 2.0, 4.0, "Unknown", "Unknown", date(2024, 1, 15)),
            ("T05", "Tea", 4, 1.5, 6.0, "Cash", "In-store", date(2024, 2, 29)),
            ("T05", "Tea", 4, 1.5, 6.0, "Cash", "In-store", date(2024, 2, 29)),
            ("T06", "Tea", 2, 1.5, 4.0, "Cash", "In-store", date(2024, 2, 29)),
            ("T07", "Tea", 2, 1.5, 3.0, "Card", "Takeaway", date(2025, 6, 15)),
            ("T08", "Other", 3, 3.33, 10.0, "Cash", "In-store", date(2024, 12, 25)),
            ("T09", "Other", 1, 5.0, 5.0, "Cash", "In-store", date(2023, 12, 31)),
            ("T13", "Other", 0, None, 5.0, "Cash", "In-store", date(2024, 3, 1)),
            ("T15", "Cookie", 3, 1.1, 3.3, "Cash", "In-store", date(2024, 3, 2)),
            ("T16", "error", 2, 2.0, 9.0, " ERROR", "In-store", date(2024, 3, 1)),
            (None, "Tea", -1, 1.5, -1.5, "Cash", "In-store", date(2024, 3, 1)),
        ],
    )


def test_summary_excludes_sales_outside_calendar_range(spark, clean):
    assert_rows(
        with_double_amounts(
            gold.sales_summary(
                gold.fact_sales(clean), dim_calendar(spark, REPORT_PERIOD)
            )
        ),
        [
            (2024, "January", "Monday", True, "Año Nuevo", 2, 4.0, 1),
            (2024, "January", "Monday", False, None, 5, 10.0, 2),
            (
                2024,
                "January",
                "Saturday",
                True,
                "Epifanía del Señor / Reyes",
                1,
                3.0,
                1,
            ),
            (2024, "February", "Thursday", False, None, 10, 16.0, 3),
            (2024, "March", "Friday", False, None, 1, 12.5, 2),
            (2024, "March", "Saturday", False, None, 3, 3.3, 1),
            (2024, "December", "Wednesday", True, "Navidad", 3, 10.0, 1),
            (2025, "June", "Sunday", False, None, 2, 3.0, 1),
        ],
    )


def test_star_schema_has_referential_integrity(clean):
    facts_df = gold.fact_sales(clean)
    items_df = gold.dim_item(clean)
    locations_df = gold.dim_location(clean)
    assert (
        items_df.count(),
        gold.deduplicate_items(items_df).count(),
        locations_df.count(),
    ) == (8, 5, 3)
    assert (
        facts_df.join(gold.deduplicate_items(items_df), "item_key")
        .join(locations_df, "location_key")
        .count()
        == 14
    )


def test_error_lists_missing_columns(raw):
    with pytest.raises(ValueError, match="missing: quantity, location"):
        silver.clean_sales(raw.drop("quantity", "location"))


def test_standardize_accepts_already_typed_columns(spark):
    typed_df = make_dataframe(spark, [record(quantity="2.0")]).withColumns(
        {
            "quantity": col("quantity").cast("double"),
            "transaction_date": to_date("transaction_date"),
        }
    )
    assert_rows(
        silver.standardize(typed_df).select("quantity", "transaction_date"),
        [(2, date(2025, 6, 14))],
    )


def test_custom_missing_value_markers_and_labels(spark):
    config = silver.CleaningConfig(markers=("n/a",), other_item="Misc", unknown="?")
    raw_df = make_dataframe(
        spark,
        [
            record(item="n/a", location="n/a", price_per_unit="9"),
            record(item="ERROR", location=None),
        ],
    )
    assert_rows(
        silver.clean_sales(raw_df, conventions=config).select("item", "location"),
        [("Misc", "?"), ("ERROR", "?")],
    )
    assert_rows(
        silver.item_prices(raw_df, conventions=config).select("item"), [("ERROR",)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_float_money_undercounts_derived_quantity_unlike_decimal(
    configure, raw, clean, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    float_sales_df = silver.clean_sales(
        raw, conventions=silver.CleaningConfig(float_money=True)
    )
    decimal_df, float_df = (
        df.select("transaction_id", "quantity") for df in (clean, float_sales_df)
    )
    assert_rows(float_df.exceptAll(decimal_df), [("T15", 2)])
    assert_rows(decimal_df.exceptAll(float_df), [("T15", 3)])


def test_float_drift(spark):
    records = [
        record("same"),
        record("loses a unit", quantity=None, price_per_unit="1.1", total_spent="3.3"),
        record("gains half a cent", total_spent="131072.01"),
        record("spoils the sums", total_spent="NaN"),
        record(
            "kept only as float", item=None, price_per_unit=None, total_spent="1e15"
        ),
    ]
    rounding_error = sum(float(np.float32(total)) - total for total in (3.3, 131072.01))
    expected = (
        date(2025, 6, 1),
        5,
        1,
        1,
        1,
        -1 + 2,
        float(np.float32(1e15)) + rounding_error,
    )
    assert_rows(measure_float_drift(make_dataframe(spark, records)), [expected])
    assert_rows(
        measure_float_drift(make_dataframe(spark, records[:4])).select("revenue_drift"),
        [(rounding_error,)],
    )


def round_to_cents(amount: Fraction) -> Decimal | None:
    cents = trunc(amount * 100 + Fraction(1 if amount > 0 else -1, 2))
    return Decimal(cents) / 100 if abs(cents) < 10**16 else None


def reference_repair_amounts(
    quantity: int | None, price: Decimal | None, total: Decimal | None
) -> tuple:
    if total is None and None not in (quantity, price):
        total = round_to_cents(quantity * Fraction(price))
    if quantity is None and None not in (total, price) and price > 0:
        units = trunc(Fraction(total) / Fraction(price))
        quantity = units if -(2**31) <= units < 2**31 else None
    if price is None and total is not None and quantity:
        price = round_to_cents(Fraction(total) / quantity)
    return quantity, price, total


def test_repairs_match_exact_fractions_for_all_combinations(spark):
    quantities = [None, 0, 1, 2, 3, -7, 2**31 - 1]
    amounts = [
        None,
        *map(
            Decimal,
            "0 0.0001 0.005 1.1 2.01 3.3 -2.01 -0.015 214748.3648 99999999999999.9999".split(),
        ),
    ]
    cases = list(product(quantities, amounts, amounts))
    columns = ["quantity", "price_per_unit", "total_spent"]
    raw_cases = [
        dict(zip(columns, (None if value is None else str(value) for value in case)))
        for case in cases
    ]
    raw_df = make_dataframe(
        spark,
        [record(f"{i:04}", item=None, **fields) for i, fields in enumerate(raw_cases)],
    )
    repaired = collect_sorted_rows(
        silver.repair_records(raw_df).select("transaction_id", *columns)
    )
    assert [row[1:] for row in repaired] == [
        reference_repair_amounts(*case) for case in cases
    ]


def test_calendar(spark):
    calendar_df = dim_calendar(spark, REPORT_PERIOD, NOON)
    assert calendar_df.agg(
        count("*"), count_if("is_weekend"), count_if("is_holiday")
    ).first() == (731, 208, 18)
    attributes = [
        "date_key",
        "day_of_week",
        "month_year",
        "quarter_year",
        "week_of_year",
        "day_of_year",
        "holiday_name",
    ]
    assert_rows(
        calendar_df.filter("date_key IN (20240106, 20240229, 20241230)").select(
            attributes
        ),
        [
            (
                20240106,
                "Saturday",
                "January 2024",
                "Q1 2024",
                1,
                6,
                "Epifanía del Señor / Reyes",
            ),
            (20240229, "Thursday", "February 2024", "Q1 2024", 9, 60, None),
            (20241230, "Monday", "December 2024", "Q4 2024", 1, 365, None),
        ],
    )


@pytest.mark.parametrize(
    ("holidays", "name"), [({(2, 29): "Leap Day"}, "Leap Day"), ({}, None)]
)
def test_single_day_calendar_with_custom_holidays(spark, holidays, name):
    calendar_df = dim_calendar(
        spark, Period.parse("2024-02-29", "2024-2-29"), holidays=holidays
    )
    assert_rows(
        calendar_df.select("holiday_name", "is_holiday"), [(name, name is not None)]
    )
