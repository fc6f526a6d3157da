"""Job parameters: the calendar period and the run time."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

_DAY = re.compile(
    r"\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*", re.ASCII | re.DOTALL
)


def parse_day(value: str | date | None, setting_name: str) -> date:
    """Parse a date setting with the same rules as sale dates. Raise ``ValueError`` naming the setting if invalid."""
    match = _DAY.fullmatch(str(value))
    if match:
        try:
            return date(*(int(part or 1) for part in match.groups()))
        except ValueError:
            pass
    raise ValueError(
        f"{setting_name} must be a real date such as 2024-01-31, not {value!r}"
    )


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start_date {self.start} is after end_date {self.end}")

    @classmethod
    def parse(
        cls, start_date: str | date | None, end_date: str | date | None
    ) -> "Period":
        return cls(parse_day(start_date, "start_date"), parse_day(end_date, "end_date"))

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def holds(self, date_col: Column | str) -> Column:
        """Return a boolean column that is true where the date falls within the period."""
        return (col(date_col) if isinstance(date_col, str) else date_col).between(
            self.start, self.end
        )


# Defaults for the run_* jobs. The run time is pinned so that reruns also reproduce the audit columns.
REPORT_PERIOD = Period(date(2024, 1, 1), date(2025, 12, 31))
RUN_TIME = datetime(2025, 6, 15, 12, 0, 0)
