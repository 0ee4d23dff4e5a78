"""Date helpers and column expressions, all independent of the session time zone."""

import re
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecast.functions.sql import as_column

DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(value: date | str) -> date:
    """Convert a value to a date. Strings must be valid dates in strict yyyy-MM-dd format."""
    if isinstance(value, date):
        return value.date() if isinstance(value, datetime) else value
    if not re.fullmatch(DAY_PATTERN, value):
        raise ValueError(f"Expected a date written yyyy-MM-dd, got {value!r}")
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real date") from error


def monday_of(day: date) -> date:
    """Return the Monday on or before a date."""
    return day - timedelta(days=day.weekday())


def get_overlapping_weeks(
    days: Iterable[date], min_offset: int, max_offset: int
) -> list[date]:
    """Return the Mondays of all weeks containing a date `min_offset` to `max_offset` days (inclusive) after any of `days`."""
    return sorted(
        {
            monday_of(day + timedelta(days=offset))
            for day in days
            for offset in range(min_offset, max_offset + 1)
        }
    )


def try_parse_day(column: Column | str) -> Column:
    """Parse a string column like `parse_day`, returning null for invalid values instead of raising."""
    column = as_column(column)
    return F.when(column.rlike(rf"\A{DAY_PATTERN}\z"), column.try_cast("date"))


def moment(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal, using midnight for a date."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_day(column: Column | str) -> Column:
    """Cast a date, timestamp or string column to a date."""
    return as_column(column).cast("date")


def week_start(column: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(to_day(column), "week")


def month_start(column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(to_day(column), "month")


def year_month(column: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring_index(to_day(column).cast("string"), "-", 2)


def in_window(
    column: Column | str, start: date | str | None = None, end: date | str | None = None
) -> Column:
    """Check whether a date is in `[start, end)`. Both bounds are optional; null dates never match."""
    day = to_day(column)
    condition = as_column(column).isNotNull()
    if start is not None:
        condition &= day >= parse_day(start)
    if end is not None:
        condition &= day < parse_day(end)
    return condition
