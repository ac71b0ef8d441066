"""Date parts and keys, computed without timestamp conversion so they are independent of time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, floor, get, lit, month, split, year

from starsmith.functions.columns import ColumnOrName, as_column

MONTH_NAMES = "January February March April May June July August September October November December"


def to_day(moment: ColumnOrName) -> Column:
    """Cast to a date, dropping the time component."""
    return as_column(moment).cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a ``timestamp_ntz``. Unlike a date, it allows predicate pushdown on timestamps."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def month_name(day: ColumnOrName) -> Column:
    """Return the full English month name."""
    # Avoid element_at: on a constant array in ANSI mode, it returns the last element for a null index.
    return get(split(lit(MONTH_NAMES), " "), month(day) - 1)


def month_key(day: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer."""
    return year(day) * 100 + month(day)


def date_key(day: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(day) * 100 + dayofmonth(day)


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by 1."""
    return year(day) * 12 + month(day) - 1


def month_key_at(index: ColumnOrName) -> Column:
    """Convert a ``month_index`` to a yyyyMM key."""
    index = as_column(index)
    return (floor(index / 12) * 100 + index % 12 + 1).cast("int")


def calendar_parts(day: ColumnOrName) -> list[Column]:
    """Return the date dimension attributes, aliased to their column names."""
    return [
        as_column(day).alias("full_date"),
        dayofmonth(day).alias("day_number_of_month"),
        month_name(day).alias("month_name"),
        month(day).alias("month_number_of_year"),
        year(day).alias("calendar_year"),
    ]
