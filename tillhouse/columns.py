"""Sales column names, their source CSV headers, and column utilities."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

# Maps each sales column to its CSV header, in the expected source column order.
SALE_HEADERS = {
    "transaction_id": "Transaction ID",
    "item": "Item",
    "quantity": "Quantity",
    "price_per_unit": "Price Per Unit",
    "total_spent": "Total Spent",
    "payment_method": "Payment Method",
    "location": "Location",
    "transaction_date": "Transaction Date",
}
SALE_COLUMNS = list(SALE_HEADERS)
VALUE_COLUMNS = SALE_COLUMNS[1:]
RECORD_COLUMNS = [*SALE_COLUMNS, "file_name", "ingest_datetime"]


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return a quoted column reference, for source file names that may contain special characters."""
    return col(quote_identifier(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"required columns are missing: {', '.join(missing)} (found: {', '.join(df.columns)})"
        )


def with_double_amounts(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last in a job so that sums do not depend on row order."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: column(name).cast("double") for name in decimal_columns}
    )
