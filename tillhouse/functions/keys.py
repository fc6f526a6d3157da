"""Surrogate keys derived from natural keys, so fact tables need no dimension lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, month, sha2, year


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the SHA-256 hash of the natural key's UTF-8 bytes as lowercase hex."""
    return sha2(natural_key, 256)


def date_key(day: Column | str) -> Column:
    """Return the date as an integer in yyyyMMdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)
