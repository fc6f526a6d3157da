"""Detect and replace missing-value markers in categorical point-of-sale columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Missing-value markers in the source data, and the default labels for missing items and other categories.
MISSING_MARKERS = ("ERROR", "UNKNOWN")
OTHER_ITEM = "Other"
UNKNOWN = "Unknown"


def is_present(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Return false if ``text`` is null or exactly matches a missing-value marker, and true otherwise."""
    return text.isNotNull() & ~text.isin(*markers)


def normalize_category(
    text: Column,
    default: str,
    *,
    trim: bool = False,
    markers: Sequence[str] = MISSING_MARKERS
) -> Column:
    """Replace nulls and missing-value markers with ``default``. If ``trim`` is set, trim spaces first."""
    label = F.trim(text) if trim else text
    return when(is_present(label, markers), label).otherwise(default)
