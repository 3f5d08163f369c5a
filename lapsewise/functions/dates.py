"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def days_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of days between two dates, negative if the end precedes the start."""
    return F.datediff(end_date, start_date).cast("bigint")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def month_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array with the first day of each month that overlaps the inclusive date range."""
    start_month = truncate_to_month(start_date)
    end_month = truncate_to_month(end_date)
    return F.when(
        start_month <= end_month,
        F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")),
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an array literal of the distinct dates in ascending order."""
    return F.array(*(F.lit(day) for day in sorted(set(dates)))).cast("array<date>")


def window_start(end_date: date, days: int) -> date:
    """Return the start date of a window of ``days`` days ending on ``end_date``, inclusive."""
    if days < 1:
        raise ValueError(f"A window needs at least one day, not {days}.")
    return end_date - timedelta(days=days - 1)


def month_ends(start_date: date, end_date: date) -> list[date]:
    """Return all month-end dates from ``start_date`` to ``end_date``, inclusive."""
    candidates = (
        date(year, month, calendar.monthrange(year, month)[1])
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    return [
        month_end for month_end in candidates if start_date <= month_end <= end_date
    ]
