"""Calendar attributes and timestamp helpers. None of them depends on the session time zone."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    create_map,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    lit,
    localtimestamp,
    quarter,
    timestamp_seconds,
    to_date,
    trunc,
    try_element_at,
    unix_seconds,
    weekday,
    weekofyear,
    year,
)

Holidays = Mapping[tuple[int, int], str]

# Spain's fixed-date national holidays, keyed by (month, day). The names appear in the output data.
NATIONAL_HOLIDAYS: Holidays = {
    (1, 1): "Año Nuevo",
    (1, 6): "Epifanía del Señor / Reyes",
    (5, 1): "Fiesta del Trabajo",
    (8, 15): "Asunción de la Virgen",
    (10, 12): "Fiesta Nacional de España",
    (11, 1): "Todos los Santos",
    (12, 6): "Día de la Constitución Española",
    (12, 8): "Inmaculada Concepción",
    (12, 25): "Navidad",
}


def date_parts(day: Column) -> dict[str, Column]:
    """Extract numeric date parts. Weeks are ISO weeks, so 2024-12-30 is in week 1 although its year is 2024.

    Days of the week are numbered from 1 (Sunday) to 7 (Saturday).
    """
    return {
        "year": year(day),
        "month": F.month(day),
        "day_of_month": dayofmonth(day),
        "quarter": quarter(day),
        "week_of_year": weekofyear(day),
        "day_of_year": dayofyear(day),
        "day_of_week_num": dayofweek(day),
    }


def date_names(day: Column) -> dict[str, Column]:
    """Return English day and month names, such as ``Monday``, ``Mon`` and ``January``."""
    patterns = {"day_of_week": "EEEE", "day_of_week_abbr": "EEE", "month_name": "MMMM"}
    return {name: date_format(day, pattern) for name, pattern in patterns.items()}


def period_labels(day: Column) -> dict[str, Column]:
    """Return month and quarter labels, such as ``January 2024`` and ``Q1 2024``."""
    return {
        "month_year": date_format(day, "MMMM y"),
        "quarter_year": date_format(day, "QQQ y"),
    }


def weekend_flags(day: Column) -> dict[str, Column]:
    """Return weekday and weekend flags, treating Saturday and Sunday as the weekend."""
    return {"is_weekday": weekday(day) < 5, "is_weekend": weekday(day) >= 5}


def holiday_flags(
    day: Column, holidays: Holidays = NATIONAL_HOLIDAYS
) -> dict[str, Column]:
    """Look up a date in the annual ``holidays`` and return the holiday flag and name."""
    entries = [
        lit(part)
        for (month, day_num), name in holidays.items()
        for part in (month * 100 + day_num, name)
    ]
    holiday_map = create_map(*entries).cast("map<int,string>")
    name = try_element_at(holiday_map, F.month(day) * 100 + dayofmonth(day))
    return {"is_holiday": name.isNotNull(), "holiday_name": name}


def is_working_day(day: Column, holidays: Holidays = NATIONAL_HOLIDAYS) -> Column:
    """Return true if the date is a weekday and not a holiday."""
    return (
        weekend_flags(day)["is_weekday"] & ~holiday_flags(day, holidays)["is_holiday"]
    )


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(moment), "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def local_time(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Passing the datetime directly to ``lit`` would use the system time zone."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def audit_timestamp(run_time: datetime | None = None) -> Column:
    """Return the audit timestamp: ``run_time`` if given, otherwise the query start time."""
    return localtimestamp() if run_time is None else local_time(run_time)


def epoch_seconds(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to exact decimal seconds since the Unix epoch."""
    return (moment - local_time(datetime(1970, 1, 1))).cast("decimal(18,6)")


def as_instant(moment: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant, as required for watermarks and time windows."""
    return timestamp_seconds(epoch_seconds(moment))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant. This reverses ``as_instant`` for window bounds."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))
