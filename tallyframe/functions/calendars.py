"""Generated calendars: days, month starts and snapshot dates.

The spines are generated with ``sequence`` + ``explode`` from a one-row frame
of bounds, so the bounds may be literals or values Spark derives from the data
(for example the latest logged change) without collecting anything.
A calendar has at most one row per day of its range, which is the size bound
that lets the jobs broadcast it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.expressions import DateLike, add_months, date_lit, month_of, month_start, to_date

# Spark's dayofweek numbering: Sunday is 1 through Saturday 7.
WEEKDAY_NUMBERS = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}


def _bounds(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    return spark.range(1).select(start.alias("lo"), end.alias("hi"))


def day_sequence(bounds: DataFrame, start: Column, end: Column, name: str = "day") -> DataFrame:
    """One row per day from ``start`` through ``end``; just ``start`` if end is earlier."""
    return bounds.select(
        F.explode(F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def month_sequence(bounds: DataFrame, start: Column, end: Column, name: str = "month_start") -> DataFrame:
    """One row per month start from ``start``'s month through ``end``'s month."""
    lo = month_start(start)
    hi = month_start(end)
    return bounds.select(
        F.explode(F.sequence(lo, F.greatest(lo, hi), F.expr("INTERVAL 1 MONTH"))).alias(name)
    )


def date_spine(spark: SparkSession, start: DateLike, as_of: DateLike | Column) -> DataFrame:
    """Days from ``start`` through ``as_of + 1`` inclusive (the day after the report date)."""
    end = as_of if isinstance(as_of, Column) else date_lit(as_of)
    lo = date_lit(start)
    return day_sequence(_bounds(spark, lo, end), lo, F.date_add(end, 1), "day")


def month_spine(spark: SparkSession, start: DateLike, run_ts: DateLike | Column) -> DataFrame:
    """Month starts from ``start``'s month through the month after ``run_ts``."""
    if isinstance(run_ts, Column):
        end = F.add_months(month_start(run_ts), 1)
    else:
        end = date_lit(add_months(month_of(run_ts), 1))
    lo = date_lit(start)
    return month_sequence(_bounds(spark, lo, end), lo, end, "month_start")


def snapshot_days(days: DataFrame, day_col: str = "day", weekday: str = "MON",
                  month_days: tuple[int, ...] = (1, 15)) -> DataFrame:
    """Keep one weekday plus the given days of each month; each date once."""
    d = F.col(day_col)
    keep = F.dayofweek(d) == F.lit(WEEKDAY_NUMBERS[weekday.upper()[:3]])
    if month_days:
        keep = keep | F.dayofmonth(d).isin(list(month_days))
    return days.where(keep)


def snapshot_calendar(spark: SparkSession, start: DateLike, as_of: DateLike | Column,
                      weekday: str = "MON", month_days: tuple[int, ...] = (1, 15)) -> DataFrame:
    """Snapshot dates from ``start`` through ``as_of + 1``: ``snapshot_date``."""
    days = date_spine(spark, start, as_of)
    return snapshot_days(days, "day", weekday, month_days).select(F.col("day").alias("snapshot_date"))


@dataclass(frozen=True)
class SnapshotDates:
    """Snapshot dates from ``start`` through ``as_of + 1``: one weekday plus given days of each month.

    The bounds are parameters, so jobs can clip intervals to them with
    literals; the generated frame has at most one row per day of the range.
    """

    start: DateLike
    as_of: DateLike
    weekday: str = "MON"
    month_days: tuple[int, ...] = (1, 15)

    @property
    def first(self) -> dt.date:
        return to_date(self.start)

    @property
    def last(self) -> dt.date:
        return max(self.first, to_date(self.as_of) + dt.timedelta(days=1))

    def frame(self, spark: SparkSession) -> DataFrame:
        """``snapshot_date`` rows."""
        return snapshot_calendar(spark, self.start, self.as_of, self.weekday, self.month_days)
