"""Test the silver table against a row-by-row Python reference implementation of the cleaning rules."""

import os
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from statistics import median_low

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows
from tillhouse.columns import SALE_COLUMNS
from tillhouse.plans.layers.silver import clean_sales
from tillhouse.sources.datasets import read_records

MISSING_VALUES = (None, "ERROR", "UNKNOWN")
WHITE_SPACE = " \t\n\r\x0b\x0c"


def match_trimmed(pattern: str, text: str | None) -> re.Match | None:
    return re.fullmatch(pattern, (text or "").strip(WHITE_SPACE), re.ASCII | re.DOTALL)


def as_quantity(number: int) -> int | None:
    return number if -(2**31) <= number < 2**31 else None


def as_money(number: Decimal, scale: int) -> Decimal | None:
    """Round half away from zero, pad to four decimal places and normalize negative zero. Return None on overflow."""
    rounded = (
        number.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        if abs(number) < 10**14
        else number
    )
    return rounded + Decimal("0.0000") if abs(rounded) < 10**14 else None


def reference_parse_quantity(text: str | None) -> int | None:
    return (match := match_trimmed(r"[+-]?\d+", text)) and as_quantity(int(match[0]))


def reference_parse_money(text: str | None) -> Decimal | None:
    return (
        match := match_trimmed(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
    ) and as_money(Decimal(match[0]), 4)


def reference_parse_date(text: str | None) -> date | None:
    match = match_trimmed(r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?", text)
    try:
        return match and date(*map(int, match.groups("1")))
    except ValueError:
        return None


def reference_clean_records(records: list[dict]) -> list[tuple]:
    items = [record["item"] and record["item"].strip(" ") for record in records]
    prices_by_item = defaultdict(list)
    for item, record in zip(items, records):
        if (
            item not in MISSING_VALUES
            and (price := reference_parse_money(record["price_per_unit"])) is not None
        ):
            prices_by_item[item].append(price)
    master_prices = {
        item: median_low(prices) for item, prices in prices_by_item.items()
    }

    sales = []
    for item, record in zip(items, records):
        item = "Other" if item in MISSING_VALUES else item
        quantity = reference_parse_quantity(record["quantity"])
        total = reference_parse_money(record["total_spent"])
        if (price := reference_parse_money(record["price_per_unit"])) is None:
            price = master_prices.get(item)
        if total is None and quantity is not None and price is not None:
            total = as_money(quantity * price, 2)
        if quantity is None and total is not None and price is not None and price > 0:
            quantity = as_quantity(int(total / price))
        if price is None and total is not None and quantity:
            price = as_money(total / quantity, 2)
        if quantity is not None and total is not None:
            labels = (
                "Unknown" if record[name] in MISSING_VALUES else record[name]
                for name in ("payment_method", "location")
            )
            transaction_date = (
                reference_parse_date(record["transaction_date"])
                or record["ingest_datetime"].date()
            )
            sales.append(
                (
                    record["transaction_id"],
                    item,
                    quantity,
                    price,
                    total,
                    *labels,
                    transaction_date,
                )
            )
    return sales


@pytest.fixture
def odd_dir() -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys, or skip if it is absent."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip("the data folder has no odd tables")
    return data_dir


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "odd_dir"])
def test_clean_sales_matches_reference(request, spark, data):
    data_dir = request.getfixturevalue(data)
    with localcontext(prec=60):
        expected = reference_clean_records(
            pq.read_table(f"{data_dir}/pos_records.parquet").to_pylist()
        )
    assert_rows(
        clean_sales(read_records(spark, data_dir)).select(*SALE_COLUMNS), expected
    )
