"""Split CSV text into lines and fields. Each record is one line; quoted fields may contain commas but not newlines."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from tillhouse.functions.parsing import (
    EXPONENT_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
)

_BYTE_ORDER_MARK = "\ufeff"
_FIRST_LINE = r"\A(?: *+\n)*+([^\n]*)"
# Matches a comma and the following field. Group 1 captures a quoted field's content, and group 2 any other field.
_FIELD = r'\G,(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def normalize_text(content: Column) -> Column:
    """Strip a leading byte-order mark and normalize CRLF and CR line endings to LF."""
    text = when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def is_blank(line: Column) -> Column:
    return trim(line) == ""


def first_line(text: Column) -> Column:
    """Return the first non-blank line of ``normalize_text`` output, or null if there is none."""
    first = substring_index(text, "\n", 1)
    first_non_blank = regexp_extract(text, _FIRST_LINE, 1)
    return when(~is_blank(first), first).when(
        ~is_blank(first_non_blank), first_non_blank
    )


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Quotes in unquoted fields are treated as literals.

    Lines never contain LF or CR, so these act as sentinels: LF starts a field, and CR starts text in which doubled
    quotes are not unescaped. Unquoting each field with ``transform`` instead would disable whole-stage codegen.
    """
    marked = regexp_replace(concat(lit(","), line), _FIELD, "\n$1\r$2")
    unquoted = substr(regexp_replace(marked, r'\r([^\n]*+)|"(")', "$1$2"), lit(2))
    return when(line.contains('"'), split(unquoted, "\n", -1)).otherwise(
        split(line, ",", -1)
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at a 1-based position, or null if it is empty or out of bounds."""
    return nullif(get(fields, (position - 1).cast("int")), lit(""))


def fold_name(name: Column) -> Column:
    """Normalize a header name for case-insensitive comparison by lowercasing ASCII letters only."""
    return translate(name, ascii_uppercase, ascii_lowercase)


def fold_literal_name(name: str) -> str:
    """Apply the same normalization as ``fold_name`` to a Python string."""
    return name.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def narrowest_type(text: Column) -> Column:
    """Infer the type of a value as written, trying int, bigint, double, date and string in that order."""
    integer_value = when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))
    date_value = when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
    return (
        when((text >= "A") & ~text.isin("NaN", "Infinity"), "string")
        .when(integer_value.between(-(2**31), 2**31 - 1), "int")
        .when(integer_value.isNotNull(), "bigint")
        .when(
            text.rlike(
                rf"\A(?:{DECIMAL_PATTERN}(?:{EXPONENT_PATTERN})?|NaN|Infinity)\z"
            ),
            "double",
        )
        .when(date_value.isNotNull(), "date")
        .when(text.isNotNull(), "string")
    )


def common_type(types: Column) -> Column:
    """Return the narrowest common supertype of the given types."""

    def all_types_in(*allowed_types: str) -> Column:
        return (size(types) > 0) & forall(types, lambda name: name.isin(*allowed_types))

    return (
        when(all_types_in("int"), "int")
        .when(all_types_in("int", "bigint"), "bigint")
        .when(all_types_in("int", "bigint", "double"), "double")
        .when(all_types_in("date"), "date")
        .otherwise("string")
    )
