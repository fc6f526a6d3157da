"""Parse quantities, monetary amounts and dates from raw point-of-sale strings. Invalid values become null.

Casts are guarded by a regex. On their own, Spark's casts are too permissive, accepting non-ASCII digits and six-digit
years, and they reject malformed input by throwing and catching an exception per value. Regex matching is itself a large
part of the cleaning cost, so values in a common format that is safe to cast take a fast path that skips it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    instr,
    length,
    lit,
    octet_length,
    spark_partition_id,
    when,
)

MONEY = "decimal(18,4)"

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(?:\d+\.?+\d*+|\.\d+)"
EXPONENT_PATTERN = r"[eE][+-]?\d+"
DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T](?s:.*))?)?)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*{pattern}\s*\z")


def _ends_in_digit(text: Column) -> Column:
    return text.substr(-1, 1).between("0", "9")


def parse_quantity(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer. Decimal notation such as ``2.0`` yields null."""
    is_fast_path = (octet_length(text) == 1) & text.between("0", "9")
    return when(
        is_fast_path | _matches_pattern(text, INTEGER_PATTERN), text.try_cast("int")
    )


def parse_money(text: Column) -> Column:
    """Parse a decimal below 10^14, rounding half away from zero to four places. ``NaN`` and ``2,50`` yield null."""
    size = octet_length(text)
    is_fast_path = (
        (size - instr(text, ".")).between(1, 2)
        & (length(text) == size)
        & (text >= "0")
        & _ends_in_digit(text)
    )
    decimal_value = text.try_cast(MONEY)
    # Check the magnitude as a double first, because rescaling 1e-999999999 as a decimal would hang.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-5, lit(0).cast(MONEY)).when(
        magnitude < 1e15, decimal_value
    )
    return when(
        is_fast_path | _matches_pattern(text, DECIMAL_PATTERN), decimal_value
    ).when(_matches_pattern(text, DECIMAL_PATTERN + EXPONENT_PATTERN), scientific_value)


def parse_float_money(text: Column) -> Column:
    """Parse an amount as a 32-bit float and widen it to double. ``NaN`` and ``Infinity`` are accepted."""
    return text.try_cast("float").cast("double")


def parse_date(text: Column) -> Column:
    """Parse a valid year-month-day date, ignoring any time component. A missing month or day defaults to 1."""
    is_fast_path = (
        (octet_length(text) == 10)
        & (instr(text, "-") == 5)
        & (text >= "0001")
        & _ends_in_digit(text)
    )
    return when(
        is_fast_path | _matches_pattern(text, DATE_PATTERN), text.try_cast("date")
    )


def evaluate_once(expr: Column) -> Column:
    """Mark an expression as nondeterministic so that Spark evaluates it once per row.

    Predicate pushdown inlines projected expressions into filters, so a column would be parsed again for each predicate
    on it. Spark does not push filters through a nondeterministic projection. This also blocks pushdown of every other
    filter, so use ``with_columns_evaluated_once`` on DataFrames that come directly from a scan.
    """
    return when(spark_partition_id() >= 0, expr)


def with_columns_evaluated_once(
    df: DataFrame, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, preserving predicate pushdown for the other columns.

    The new columns depend on the output of ``explode``, and Spark cannot push predicates on it below the generator.
    """
    barrier_df = df.withColumns(dict(exprs)).withColumn("_gate", explode(lit([True])))
    return barrier_df.withColumns(
        {name: when(col("_gate"), col(name)) for name in exprs}
    ).drop("_gate")


# Parser for each non-string sales column.
PARSERS = {
    "quantity": parse_quantity,
    "price_per_unit": parse_money,
    "total_spent": parse_money,
    "transaction_date": parse_date,
}
