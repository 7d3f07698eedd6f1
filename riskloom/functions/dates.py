"""Expressions for dates stored as a day of the month and a month name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_add,
    dayofmonth,
    last_day,
    lit,
    make_date,
    nullif,
    when,
)

from riskloom.functions import as_column
from riskloom.functions.text import normalize_text

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def calendar_date(year: int, month_name: Column | str, day: Column | str) -> Column:
    """Return the date in ``year``, or null if the month is not in ``MONTHS`` or the day is invalid for that month."""
    month = array_position(lit(list(MONTHS)), normalize_text(month_name)).cast("int")
    month_start = make_date(lit(year), nullif(month, lit(0)), lit(1))
    day = as_column(day)
    return when(
        day.between(1, dayofmonth(last_day(month_start))),
        date_add(month_start, day - 1),
    )
