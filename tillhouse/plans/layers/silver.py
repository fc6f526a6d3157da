"""The silver layer: standardize raw records, compute master prices, fill missing amounts and drop invalid records."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, to_date, trim, when, xxhash64

from tillhouse.columns import SALE_COLUMNS, require_columns, with_double_amounts
from tillhouse.functions.amounts import derive_price, derive_quantity, derive_total
from tillhouse.functions.categories import (
    MISSING_MARKERS,
    OTHER_ITEM,
    UNKNOWN,
    is_present,
    normalize_category,
)
from tillhouse.functions.dates import audit_timestamp
from tillhouse.functions.parsing import (
    MONEY,
    PARSERS,
    evaluate_once,
    parse_float_money,
    with_columns_evaluated_once,
)
from tillhouse.operators.expectations import Rule, expect_or_drop
from tillhouse.operators.joins import LookupTable
from tillhouse.operators.quantiles import (
    WEIGHT,
    histogram,
    histogram_median,
    compact_histogram,
)
from tillhouse.settings import REPORT_PERIOD, RUN_TIME, Period
from tillhouse.sources.datasets import read_records
from tillhouse.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

ITEM_PRICES = Table(
    "silver",
    "item_prices",
    "Median recorded price of each item, used to fill missing prices",
)
CLEAN_SALES = Table(
    "silver",
    "clean_sales",
    "Standardized and repaired sales that have a quantity and a total",
)

FINANCIAL_INTEGRITY = Rule(
    "financial_integrity", "quantity IS NOT NULL AND total_spent IS NOT NULL"
)

_COLUMN_TYPES = {
    "quantity": "int",
    "price_per_unit": MONEY,
    "total_spent": MONEY,
    "transaction_date": "date",
}


@dataclass(frozen=True)
class CleaningConfig:
    """Settings for the point-of-sale missing-value markers, their replacement labels, and the monetary data type.

    Amounts are exact decimals by default. ``float_money`` parses them as 32-bit floats to reproduce float-based results.
    """

    markers: tuple[str, ...] = MISSING_MARKERS
    other_item: str = OTHER_ITEM
    unknown: str = UNKNOWN
    float_money: bool = False


DEFAULT_CLEANING_CONFIG = CleaningConfig()

Prices = DataFrame | LookupTable


def _text(name: str) -> Column:
    return col(name).cast("string")


def _parse_column(raw_df: DataFrame, name: str, conventions: CleaningConfig) -> Column:
    """Parse a string column, or just cast it if the reader has already typed it."""
    if conventions.float_money and _COLUMN_TYPES[name] == MONEY:
        return parse_float_money(col(name))
    is_string = dict(raw_df.dtypes)[name] == "string"
    return (
        PARSERS[name](col(name))
        if is_string
        else col(name).try_cast(_COLUMN_TYPES[name])
    )


def standardize(
    raw_df: DataFrame, conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG
) -> DataFrame:
    """Parse the sale columns and fill missing categories and dates, without dropping rows or repairing amounts.

    Only ``item`` is trimmed. A missing or unparseable date defaults to the ingest date. ``item_assumed`` and
    ``date_assumed`` flag imputed values. Non-sale columns pass through unchanged, so filters on them, such as on
    the ingest time, are pushed down to the file scan.
    """
    require_columns(raw_df, [*SALE_COLUMNS, "ingest_datetime"])
    markers = conventions.markers
    typed_df = with_columns_evaluated_once(
        raw_df, {name: _parse_column(raw_df, name, conventions) for name in PARSERS}
    ).withColumns(
        {
            "item": normalize_category(
                _text("item"), conventions.other_item, trim=True, markers=markers
            ),
            "item_assumed": ~is_present(trim(_text("item")), markers),
            "payment_method": normalize_category(
                _text("payment_method"), conventions.unknown, markers=markers
            ),
            "location": normalize_category(
                _text("location"), conventions.unknown, markers=markers
            ),
        }
    )
    return typed_df.withColumns(
        {
            "date_assumed": col("transaction_date").isNull(),
            "transaction_date": coalesce(
                "transaction_date", to_date("ingest_datetime")
            ),
        }
    )


def is_priced() -> Column:
    """Return a predicate matching standardized records with a non-imputed item and a parseable price."""
    return ~col("item_assumed") & col("price_per_unit").isNotNull()


def priced_records(raw_df: DataFrame) -> DataFrame:
    """Return the standardized records used to compute master prices, including any that cleaning would drop."""
    return standardize(raw_df).filter(is_priced())


def get_dated_records(raw_df: DataFrame) -> DataFrame:
    """Return the standardized records whose transaction date was parsed rather than imputed."""
    return standardize(raw_df).filter(~col("date_assumed"))


def build_record_histogram(
    raw_df: DataFrame,
    scope: Sequence[str] = (),
    conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Build a price histogram per standardized item. Records lacking an item or a valid price count under a null price.

    Raw price strings are aggregated before parsing, so each is parsed once rather than once per record.
    """
    require_columns(raw_df, ["item", "price_per_unit"])
    keys = [*scope, "item"]
    price_col = "price_per_unit"
    markers = conventions.markers
    item = normalize_category(
        _text("item"), conventions.other_item, trim=True, markers=markers
    )
    normalized_df = raw_df.withColumns(
        {
            "item": item,
            price_col: when(is_present(trim(_text("item")), markers), col(price_col)),
        }
    )
    parsed_df = histogram(normalized_df, keys, price_col).withColumn(
        price_col, evaluate_once(_parse_column(raw_df, price_col, conventions))
    )
    return parsed_df.groupBy(*keys, price_col).agg(F.sum(WEIGHT).alias(WEIGHT))


def build_price_histogram(raw_df: DataFrame) -> DataFrame:
    """Build a price histogram per item, excluding records that lack an item or a valid price."""
    return build_record_histogram(raw_df).dropna(subset="price_per_unit")


def compute_master_prices(
    histogram_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each item's ``master_price`` (lower median, or null) and ``records`` count from ``build_record_histogram``."""
    keys = [*scope, "item"]
    price_col = "price_per_unit"
    return histogram_median(
        compact_histogram(histogram_df, keys, price_col),
        keys,
        price_col,
        "master_price",
        F.sum(WEIGHT).alias("records"),
    )


def compute_non_null_master_prices(
    histogram_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute master prices from the output of ``build_record_histogram``, dropping items that have none."""
    return (
        compute_master_prices(histogram_df, scope)
        .dropna(subset="master_price")
        .drop("records")
    )


def item_prices(
    raw_df: DataFrame,
    scope: Sequence[str] = (),
    conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Compute each item's master price, the lower median of its recorded prices, within each ``scope`` group."""
    return compute_non_null_master_prices(
        build_record_histogram(raw_df, scope, conventions), scope
    )


def load_master_prices(warehouse: Warehouse) -> LookupTable:
    """Load the stored master prices as a lookup table with precomputed statistics, reusable across joins."""
    return LookupTable(warehouse.read(ITEM_PRICES), ["item"], is_stored=True)


def fill_prices(
    sales_df: DataFrame, prices: Prices, scope: Sequence[str] = ()
) -> DataFrame:
    """Fill null prices in standardized sales with the item's master price, retaining the ``master_price`` column."""
    if isinstance(prices, DataFrame):
        prices = LookupTable(prices, [*scope, "item"])
    price = col("price_per_unit")
    salt = xxhash64("transaction_id", "ingest_datetime", "total_spent")
    return prices.attach(
        sales_df, {"master_price": col("master_price")}, spread=salt
    ).withColumns(
        {
            "price_from_master": price.isNull() & col("master_price").isNotNull(),
            "price_per_unit": coalesce(price, "master_price"),
        }
    )


def fill_missing_amounts(sales_df: DataFrame) -> DataFrame:
    """Derive a missing quantity, price or total from the other two, and set the matching ``*_computed`` flag.

    Each formula needs both other amounts, so at most one applies to a sale and their order does not matter.
    """
    quantity = col("quantity")
    price = col("price_per_unit")
    total = col("total_spent")
    money_type = dict(sales_df.dtypes)["total_spent"]
    filled_df = sales_df.withColumns(
        {
            "_quantity": coalesce(quantity, derive_quantity(total, price, money_type)),
            "_price": coalesce(price, derive_price(total, quantity, money_type)),
            "_total": coalesce(total, derive_total(quantity, price, money_type)),
        }
    )
    return filled_df.withColumns(
        {
            "quantity_computed": quantity.isNull() & col("_quantity").isNotNull(),
            "price_computed": price.isNull() & col("_price").isNotNull(),
            "total_computed": total.isNull() & col("_total").isNotNull(),
            "quantity": col("_quantity"),
            "price_per_unit": col("_price"),
            "total_spent": col("_total"),
        }
    ).drop("_quantity", "_price", "_total")


def repair_records(
    raw_df: DataFrame,
    prices: Prices | None = None,
    scope: Sequence[str] = (),
    conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Standardize and repair all records without dropping any. If omitted, ``prices`` is computed from ``raw_df``."""
    sales_df = standardize(raw_df, conventions)
    if prices is None:
        # The histogram also identifies hot keys, so the records are scanned twice regardless of the number of items.
        master_prices_df = compute_master_prices(
            build_record_histogram(raw_df, scope, conventions), scope
        )
        prices = LookupTable(master_prices_df, [*scope, "item"], col("records"))
    return fill_missing_amounts(fill_prices(sales_df, prices, scope))


def get_valid_sales(
    raw_df: DataFrame,
    prices: Prices | None = None,
    conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Return the repaired records that pass the financial integrity rule, with their repair flags and lineage columns."""
    return expect_or_drop(
        repair_records(raw_df, prices, conventions=conventions), FINANCIAL_INTEGRITY
    )


def select_silver_columns(
    sales_df: DataFrame, at: datetime | None = None, *extra_cols: Column
) -> DataFrame:
    """Project repaired records to the silver table schema, plus any ``extra_cols``."""
    return sales_df.select(
        *SALE_COLUMNS,
        col("ingest_datetime").alias("bronze_ingest_datetime"),
        audit_timestamp(at).alias("silver_processed_timestamp"),
        *extra_cols,
    )


def clean_sales(
    raw_df: DataFrame,
    prices: Prices | None = None,
    at: datetime | None = None,
    conventions: CleaningConfig = DEFAULT_CLEANING_CONFIG,
) -> DataFrame:
    """Build the silver sales table. Duplicates, null IDs, refunds and inconsistent totals are all retained."""
    return select_silver_columns(get_valid_sales(raw_df, prices, conventions), at)


def store_clean_sales(
    warehouse: Warehouse, repaired_df: DataFrame, at: datetime | None = None
) -> dict[str, int]:
    """Overwrite the silver table with the repaired records that pass the financial integrity rule.

    The ``kept`` and ``dropped`` record counts are returned, logged, and set as table tags.
    """
    observation = Observation()
    warehouse.replace(
        CLEAN_SALES,
        expect_or_drop(
            select_silver_columns(repaired_df, at), FINANCIAL_INTEGRITY, observation
        ),
    )
    report_quality_metrics(warehouse, observation.get)
    return observation.get


def report_quality_metrics(warehouse: Warehouse, counts: Mapping[str, int]) -> None:
    """Log the financial integrity rule's ``kept`` and ``dropped`` counts, and set them as tags on the silver table."""
    warehouse.set_tags(
        CLEAN_SALES,
        {f"{FINANCIAL_INTEGRITY.name}.{name}": count for name, count in counts.items()},
    )
    log.info(
        "%s: kept %d, dropped %d",
        FINANCIAL_INTEGRITY.name,
        counts["kept"],
        counts["dropped"],
    )


def read_period_sales(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return the clean sales within the period. Master prices are computed from all records in ``data_dir``."""
    return clean_sales(read_records(spark, data_dir)).filter(
        period.holds("transaction_date")
    )


def run_standardize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw string records into typed records, without repairing or dropping any."""
    sales_df = standardize(read_records(spark, data_dir))
    return with_double_amounts(
        sales_df.select(*SALE_COLUMNS, "date_assumed", "file_name", "ingest_datetime")
    )


def run_item_prices(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute and store each item's master price."""
    warehouse = warehouse or Warehouse.create(spark)
    return with_double_amounts(
        warehouse.replace(ITEM_PRICES, item_prices(read_records(spark, data_dir)))
    )


def run_clean_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    at: datetime = RUN_TIME,
) -> DataFrame:
    """Standardize and repair the raw records, and write those with a quantity and a total to the silver table."""
    warehouse = warehouse or Warehouse.create(spark)
    store_clean_sales(warehouse, repair_records(read_records(spark, data_dir)), at)
    return with_double_amounts(warehouse.read(CLEAN_SALES))
