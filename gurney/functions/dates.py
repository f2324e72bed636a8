"""Calendar helpers: Sunday-ending weeks, Monday-based weekdays, week indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending_sunday(c) -> Column:
    """The first Sunday on or after the date (a Sunday is its own week end)."""
    return F.next_day(F.date_sub(_col(c), 1), "Sun")


def weekday_index(c) -> Column:
    """Monday 0 through Sunday 6."""
    return F.weekday(_col(c))


def week_date(t, origin) -> Column:
    """Date of 1-based week ``t`` counted in 7-day steps from ``origin``."""
    return F.date_add(_col(origin), (_col(t) - 1) * 7)
