"""Calendar expressions: Monday-to-Sunday weeks, ISO weeks and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending(c: Column | str) -> Column:
    """The Sunday on or after the date, so weeks run Monday to Sunday."""
    return F.next_day(F.date_sub(_col(c), 1), "Sun")


def iso_week(c: Column | str) -> Column:
    """ISO-8601 week number (2022-01-01 is week 52, 2024-12-30 is week 1)."""
    return F.weekofyear(_col(c))


def weekday_name(c: Column | str) -> Column:
    """English day name with a capital initial, such as 'Monday'."""
    return F.date_format(_col(c), "EEEE")


def month_label(c: Column | str) -> Column:
    """Month of the date as 'yyyy-MM' text."""
    return F.date_format(_col(c), "yyyy-MM")


def month_end(c: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(c))


def add_weeks(c: Column | str, weeks: int | Column) -> Column:
    """Shift a date by whole weeks."""
    days = weeks * 7 if isinstance(weeks, int) else weeks * F.lit(7)
    return F.date_add(_col(c), days)
