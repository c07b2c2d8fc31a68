"""Calendar attributes of an order date.

All are built-in date expressions. The week number follows the classic
Sunday-start rule: 1 January is always in week 1 and every Sunday starts a new
week, so a year has weeks 1 to 54. It is not the ISO week (``weekofyear``),
which disagrees on roughly four days in ten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(d: str | Column) -> Column:
    return F.col(d) if isinstance(d, str) else d


def month_name(d: str | Column) -> Column:
    """English full month name, 'January' .. 'December'."""
    return F.date_format(_c(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """English full weekday name, 'Sunday' .. 'Saturday'."""
    return F.date_format(_c(d), "EEEE")


def weekday_number(d: str | Column, week_start: str = "sunday") -> Column:
    """Weekday as 1..7, starting on Sunday (default) or Monday."""
    d = _c(d)
    if week_start == "sunday":
        return F.dayofweek(d)
    if week_start == "monday":
        return F.weekday(d) + 1
    raise ValueError("week_start must be 'sunday' or 'monday'")


def week_of_year(d: str | Column) -> Column:
    """Sunday-start week of the year, 1 January in week 1 (values 1..54)."""
    d = _c(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def calendar_columns(d: str | Column) -> list[Column]:
    """year, month, month_name, quarter, week, day of a date column."""
    d = _c(d)
    return [
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        week_of_year(d).alias("week"),
        F.dayofmonth(d).alias("day"),
    ]


def written_date(timestamp: str | Column) -> Column:
    """The day of a landed timestamp as its sender wrote it.

    Landed timestamps have no zone. They are read as UTC instants, which the
    session would shift into its own zone before taking the day.
    """
    return F.to_date(F.to_utc_timestamp(timestamp, F.current_timezone()))
