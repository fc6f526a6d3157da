"""Tests for parsing quantities, amounts and dates. The invalid values are synthetic."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tillhouse.functions.categories import normalize_category
from tillhouse.functions.parsing import parse_date, parse_money, parse_quantity
from tillhouse.settings import Period, parse_day

ASCII_SPACE = " \t\n\v\f\r"


def apply(spark, parser, texts) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(parser(col("text"))).toArrow().column(0).to_pylist()


def assert_parses(spark, parser, cases: dict) -> None:
    assert dict(zip(cases, apply(spark, parser, cases))) == cases


def test_parse_quantity(spark):
    valid = {
        "2": 2,
        "+2": 2,
        "-1": -1,
        " 3\t": 3,
        "007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        "2.0",
        "1e2",
        "two",
        "x2",
        "2 2",
        "2147483648",
        "\u0663",
        "\x012",
        "2\u00a0",
        "-",
        "",
        "ERROR",
        None,
    ]
    assert_parses(spark, parse_quantity, valid | dict.fromkeys(invalid))


def test_parse_money(spark):
    valid = {
        "2.5": "2.5",
        " 2.50\n": "2.5",
        ".5": "0.5",
        "5.": "5",
        "-1.550E+00": "-1.55",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049999": "0",
        "5e-5": "0.0001",
        "1e-999999999": "0",
        "0e100": "0",
        "0.e99": "0",
        "1.e5": "100000",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        "NaN",
        "Infinity",
        "2,50",
        "€2.50",
        "2.5f",
        "1e14",
        "1e999999999",
        ".",
        "e5",
        "\u0663.5",
        "",
        None,
    ]
    invalid += ["1\u0662.5", "\x012.5", "2.5\x01", "x2.50", "1e9.5", "1.2.5"]
    assert_parses(
        spark,
        parse_money,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_date(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        " 2024-1-5 ": date(2024, 1, 5),
        "2024-01-05T08:05:00": date(2024, 1, 5),
        "2024-1-5 9": date(2024, 1, 5),
        "2024-01-05 at\nnoon": date(2024, 1, 5),
        "2024-03": date(2024, 3, 1),
        "2024": date(2024, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "31/01/2024",
        "20240105",
        "+2024-01-05",
        "12024-01-05",
        "0000-01-01",
        "2024-01-5\x01",
    ]
    assert_parses(
        spark,
        parse_date,
        valid
        | dict.fromkeys([*invalid, "2024-03 12", "2024-01-05x", "today", "", None]),
    )


def test_missing_markers_match_exactly_and_trim_removes_only_spaces(spark):
    trim_cases = {
        " ERROR ": "Other",
        None: "Other",
        "error": "error",
        "  ": "",
        "\tTea ": "\tTea",
    }
    assert_parses(
        spark, lambda text: normalize_category(text, "Other", trim=True), trim_cases
    )
    assert_parses(
        spark,
        lambda text: normalize_category(text, "Unknown"),
        {"UNKNOWN": "Unknown", " ERROR": " ERROR"},
    )


def reference_parse_money(text: str) -> Decimal | None:
    number = text.strip(ASCII_SPACE)
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", number)
        or Decimal(number).copy_abs() >= 10**14
    ):
        return None
    return Decimal(number).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def reference_parse_date(text: str) -> date | None:
    try:
        return parse_day(text, "day")
    except ValueError:
        return None


@settings(max_examples=12, deadline=None, database=None)
@given(st.lists(st.text("0159.eE+- \t,", max_size=9), min_size=100, max_size=200))
def test_parse_money_matches_decimal_reference(spark, texts):
    assert apply(spark, parse_money, texts) == [
        reference_parse_money(text) for text in texts
    ]


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(r"\A ?[02]0[02][04](-[0-3]{0,3}){0,2}[ T\x01x]?[1 ]?\Z"),
        min_size=60,
        max_size=100,
    )
)
def test_parse_date_matches_settings_parser(spark, texts):
    assert apply(spark, parse_date, texts) == [
        reference_parse_date(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("start", "end", "message"),
    [
        (None, "2024", "start_date"),
        ("2024", "2025-12-31'); --", "end_date"),
        ("2024-01-02", "2024-01-01", "after"),
    ],
)
def test_period_parse_error_identifies_invalid_bound(start, end, message):
    with pytest.raises(ValueError, match=message):
        Period.parse(start, end)
