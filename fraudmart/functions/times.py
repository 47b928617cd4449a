"""Time-zone-independent helpers for timestamps, intervals and business dates."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, expr, lit

from fraudmart.schema import TIMESTAMP_TYPE

ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast(TIMESTAMP_TYPE)


def interval_sql(duration: timedelta) -> str:
    """Format a non-negative duration as a SQL interval literal with microsecond precision."""
    seconds, micros = divmod(duration // ONE_MICROSECOND, 1_000_000)
    return f"INTERVAL '{seconds}.{micros:06d}' SECOND"


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a non-negative duration."""
    return expr(interval_sql(duration))


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def end_of_day_datetime(day: date) -> datetime:
    """Return midnight at the end of a business day, which is its default load timestamp."""
    return start_of_day(day + timedelta(days=1))


def end_of_day(day: Column | str) -> Column:
    """Return the equivalent of ``end_of_day_datetime`` for a date column."""
    return date_add(day, 1).cast(TIMESTAMP_TYPE)


def format_day(day: date) -> str:
    """Format a business date as ``DDMMYYYY``, as used in file names and the ledger."""
    return f"{day.day:02d}{day.month:02d}{day.year:04d}"
