"""Calendar expressions: literals without time zone, month slices and period keys.

Weeks start on Sunday. A week belongs to the year of its Sunday and is numbered
1 + (day of year of that Sunday - 1) div 7, so 2026-01-01 (a Thursday) lies in
week 202552, the week of Sunday 2025-12-28.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ts_literal(value) -> Column:
    """A timestamp_ntz literal; a date means its midnight. Independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    else:
        text = as_date(value).isoformat() + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def month_bounds(year: int | None, month: int | None) -> tuple[dt.date, dt.date] | None:
    """First day of the month and first day of the next, or None for a month that does not exist."""
    if year is None or month is None or not 1 <= month <= 12 or not 1 <= year <= 9999:
        return None
    start = dt.date(year, month, 1)
    end = dt.date(year + 1, 1, 1) if month == 12 else dt.date(year, month + 1, 1)
    return start, end


def in_range(ts_col: str, start, end_exclusive) -> Column:
    """start <= ts < end_exclusive as a predicate that reaches the Parquet scan."""
    col = F.col(ts_col)
    return (col >= ts_literal(start)) & (col < ts_literal(end_exclusive))


def in_days(ts_col: str, first_day, last_day) -> Column:
    """ts falls on a day from first_day to last_day, any time of day."""
    return in_range(ts_col, as_date(first_day), as_date(last_day) + dt.timedelta(days=1))


def week_sunday(day: Column) -> Column:
    """The Sunday that starts the week of `day` (dayofweek is 1 on Sunday)."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def week_key(day: Column) -> Column:
    """yyyyww of the Sunday-start week holding `day`."""
    sunday = week_sunday(day)
    return (F.year(sunday) * 100 + F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")


def month_key(day: Column) -> Column:
    """yyyymm of `day`."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def day_key(day: Column) -> Column:
    """yyyymmdd of `day`."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def python_week_sunday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=(day.weekday() + 1) % 7)


def python_month_last(day: dt.date) -> dt.date:
    nxt = dt.date(day.year + 1, 1, 1) if day.month == 12 else dt.date(day.year, day.month + 1, 1)
    return nxt - dt.timedelta(days=1)
