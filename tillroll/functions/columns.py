"""Column expressions: code normalisation, calendar parts and money helpers."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_SUM

PENNY = Decimal("0.01")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalise_code(code: str | Column) -> Column:
    """Stock code without outer U+0020 spaces, upper-cased; tabs and inner spaces stay."""
    return F.upper(F.trim(col_(code)))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(col_(d), "month")


def yyyymm(d: str | Column) -> Column:
    """Month key as an integer, e.g. 201012."""
    d = col_(d)
    return F.year(d) * 100 + F.month(d)


def day_of_week(d: str | Column) -> Column:
    """ISO day of week, Monday = 1 to Sunday = 7."""
    return (F.weekday(col_(d)) + 1).cast("int")


def day_name(d: str | Column) -> Column:
    return F.date_format(col_(d), "EEEE")


def month_name(d: str | Column) -> Column:
    return F.date_format(col_(d), "MMMM")


def is_weekend(d: str | Column) -> Column:
    return day_of_week(d).isin(6, 7)


def iso_year(d: str | Column) -> Column:
    """ISO-8601 week-numbering year (2010-01-03 belongs to 2009)."""
    return F.extract(F.lit("YEAROFWEEK"), col_(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    return F.weekofyear(col_(d)).cast("int")


def week_start(d: str | Column) -> Column:
    """Monday of the ISO week holding the date."""
    d = col_(d)
    return F.date_sub(d, F.weekday(d))


def sum_or_zero(value: Column, cond: Column | None = None, dtype=MONEY_SUM) -> Column:
    """Sum of ``value`` (over rows where ``cond`` holds), 0 rather than null when none."""
    v = value if cond is None else F.when(cond, value)
    return F.coalesce(F.sum(v), F.lit(0)).cast(dtype)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")


def within_penny(a: Column, b: Column) -> Column:
    """True when two money totals differ by at most one penny (a gap of 0.01 passes)."""
    return F.abs(a - b) <= F.lit(PENNY)


def timestamp(value: str | dt.datetime) -> Column:
    """A timestamp without a zone, whatever the zones of the session and of the driver's machine."""
    return F.lit(value if isinstance(value, str) else value.isoformat(" ")).cast("timestamp_ntz")
