"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id(d: str | Column) -> Column:
    """The date as the integer yyyymmdd."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week(d: str | Column) -> Column:
    """Monday 1 to Sunday 7 (``dayofweek`` starts on Sunday, so use weekday)."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d: str | Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(_col(d), "EEEE")


def month_name(d: str | Column) -> Column:
    """Full English month name, e.g. 'December'."""
    return F.date_format(_col(d), "MMMM")


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number: weeks start Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(d))


def is_weekend(d: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(d)) >= 5
