"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | dt.datetime | str


def to_datetime(value: DateLike) -> dt.datetime:
    """Parse a run time given as datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def to_date(value: DateLike) -> dt.date:
    """Parse a calendar date given as date, datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_lit(value: DateLike) -> Column:
    """A time-zone-free timestamp literal (constant-folded, so it pushes down)."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: DateLike) -> Column:
    """A date literal."""
    return F.lit(to_date(value).isoformat()).cast("date")


def month_of(value: DateLike) -> dt.date:
    """First day of the month of a run time, computed on parameters only."""
    d = to_date(value)
    return dt.date(d.year, d.month, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Shift a first-of-month date by whole months."""
    index = d.year * 12 + (d.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "MM")


def pct_change(cur: Column, prev: Column) -> Column:
    """``(cur / prev - 1) * 100`` in double; NULL when prev is 0 or NULL."""
    return (F.try_divide(cur.cast("double"), prev.cast("double")) - F.lit(1.0)) * F.lit(100.0)


def pct_change_or_zero(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev * 100`` in double; 0 when prev is 0, NULL when NULL."""
    ratio = F.try_divide((cur - prev).cast("double"), prev.cast("double")) * F.lit(100.0)
    return F.when(prev == 0, F.lit(0.0)).otherwise(ratio)


# Text the change log stores for dates: four-digit year, two-digit month and day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text the change log stores for money: optional sign, digits, up to two decimals.
MONEY_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def parse_date_text(col: Column) -> Column:
    """Logged ``YYYY-MM-DD`` text as a date; NULL when it does not convert."""
    text = F.trim(col)
    return F.when(text.rlike(DATE_TEXT_PATTERN), text.try_cast("date"))


def parse_money_text(col: Column) -> Column:
    """Logged decimal text as decimal(18,2); NULL when it does not convert."""
    text = F.trim(col)
    return F.when(text.rlike(MONEY_TEXT_PATTERN), text.try_cast("decimal(18,2)"))
