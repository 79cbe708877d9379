"""Calendar arithmetic that doesn't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    day,
    floor,
    hour,
    lit,
    make_date,
    make_timestamp_ntz,
    month,
    pmod,
    year,
)


def month_number(date: Column) -> Column:
    """Return the month index of ``date``. Consecutive months have consecutive indexes, even across years."""
    return year(date) * 12 + month(date) - 1


def first_of_month(month_index: Column) -> Column:
    """Return the first day of the month with the given :func:`month_number`."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )


def count_anniversaries(start: Column, end: Column) -> Column:
    """Count the anniversaries of ``start`` on or before ``end``. 29 February maps to the 28th in non-leap years."""
    years = year(end) - year(start)
    return years - (add_months(start, years * 12) > end).cast("int")


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp without time zone to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), zero, zero)
