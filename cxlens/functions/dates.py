"""Report windows computed once on the driver and passed as literals.

Literal bounds fold into the plan and reach the Parquet scan as pushed
filters (and as partition filters on date-partitioned tables).
"""

from __future__ import annotations

import calendar
import datetime as dt


def days_back(as_of: dt.date, days: int) -> dt.date:
    """Start of a trailing window of ``days`` days (``as_of - days``)."""
    return as_of - dt.timedelta(days=days)


def months_back(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` minus whole calendar months, clamped to the month's last day."""
    index = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(as_of.day, calendar.monthrange(year, month)[1])
    return dt.date(year, month, day)


def month_start_months_back(as_of: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` calendar months before ``as_of``."""
    return months_back(as_of, months).replace(day=1)
