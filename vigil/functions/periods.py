"""Report periods and time helpers.

A period is [start, end) on the day partition column. A missing end, or an
end equal to the start, means the single day `start`; an end before the
start is an invalid period that selects nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def to_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).replace("T", " ").rstrip("Z")
    return dt.datetime.fromisoformat(text)


def normalise(start, end=None) -> tuple[dt.date, dt.date] | None:
    """(start, end) of a period, or None when the end precedes the start."""
    start = to_date(start)
    end = to_date(end)
    if end is None or end == start:
        end = start + dt.timedelta(days=1)
    if end < start:
        return None
    return start, end


def period_filter(date_col: Column, start, end=None) -> Column:
    """Predicate start <= date < end on a date column, pushed to the partition column."""
    period = normalise(start, end)
    if period is None:
        return F.lit(False)
    return (date_col >= F.lit(period[0])) & (date_col < F.lit(period[1]))


def period_columns(start: Column, end: Column) -> tuple[Column, Column, Column]:
    """Column form of normalise for per-row periods: (start, end, valid)."""
    norm_end = F.when(end.isNull() | (end == start), F.date_add(start, 1)).otherwise(end)
    return start, norm_end, norm_end >= start


def round_to_millis(ts: Column) -> Column:
    """Round a timestamp to whole milliseconds, half up, as TIMESTAMP(3) does."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(F.floor((micros + F.lit(500)) / F.lit(1000)) * F.lit(1000))


def window_start(ts: Column, minutes: int = 5) -> Column:
    """Start of the tumbling window of `minutes` that holds ts, aligned to the hour."""
    return F.window(ts, f"{minutes} minutes").start
