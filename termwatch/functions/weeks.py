"""Date helpers for calendar weeks, which run from Sunday to Saturday."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before a date."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def course_week(start_date: Column | str, day: Column | str) -> Column:
    """Return the course week number of ``day``, where the week containing ``start_date`` is 1.

    Weeks roll over on Sundays rather than every seven days from the start, so the day after a
    Saturday start is already in week 2. Earlier weeks are numbered 0, -1 and so on.
    """
    return (F.floor(F.datediff(day, week_start(start_date)) / 7) + 1).cast("int")
