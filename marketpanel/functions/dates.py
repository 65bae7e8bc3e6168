"""Month arithmetic on dates, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    floor,
    lit,
    make_date,
    regexp_extract,
    trunc,
    when,
)

from marketpanel.schemas import DATE


def period_start(
    date_col: Column | str = DATE, grain: str = "month", offset_months: int = 0
) -> Column:
    """Truncate a date to the start of its month or year, then shift it by ``offset_months``."""
    start = trunc(date_col, grain)
    return add_months(start, offset_months) if offset_months else start


def month_number(date_col: Column | str = DATE) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_from_number(index: Column) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return make_date(
        floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1)
    )


def period_to_date(year: Column, period: Column | None = None) -> Column:
    """Return the start date of a four-digit year or its month ``M01``-``M12``; null if invalid."""
    month = lit("1") if period is None else regexp_extract(period, r"^M(\d\d?)\z", 1)
    date_str = concat(year, lit("-"), month, lit("-1"))
    return when(year.rlike(r"^\d{4}\z"), date_str.try_cast("date"))
