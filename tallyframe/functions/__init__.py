"""Scalar column expressions and generated calendars."""

from tallyframe.functions.calendars import (
    date_spine,
    month_spine,
    snapshot_calendar,
    snapshot_days,
)
from tallyframe.functions.expressions import (
    date_lit,
    month_start,
    parse_date_text,
    parse_money_text,
    pct_change,
    pct_change_or_zero,
    ts_lit,
)

__all__ = [
    "date_lit",
    "date_spine",
    "month_spine",
    "month_start",
    "parse_date_text",
    "parse_money_text",
    "pct_change",
    "pct_change_or_zero",
    "snapshot_calendar",
    "snapshot_days",
    "ts_lit",
]
