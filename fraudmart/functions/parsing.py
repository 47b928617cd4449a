"""Strict parsers for raw source values. Malformed input returns null instead of raising.

Spark's casts are lenient (they accept exponents, padding, time zone suffixes and partial dates), so
each value is validated against a pattern before it is cast.
"""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    regexp_replace,
    replace,
    rlike,
    to_timestamp_ntz,
    try_to_timestamp,
    when,
    year,
)

from fraudmart.schema import MONEY_TYPE, TIMESTAMP_TYPE

_AMOUNT_PATTERN = "[+-]?[0-9]+([.,][0-9]+)?"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Excel stores dates as the number of days since this epoch.
_SERIAL_EPOCH = date(1899, 12, 30)


def _matches_pattern(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A{pattern}\z"))


def parse_amount(text: Column) -> Column:
    """Parse an amount with a decimal comma or point, rounding half cents away from zero."""
    normalised = replace(text, lit(","), lit("."))
    return when(
        _matches_pattern(text, _AMOUNT_PATTERN), normalised.try_cast(MONEY_TYPE)
    )


def parse_timestamp(text: Column, *formats: str) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ, ignoring the session time zone.

    ``formats`` are fallback Spark datetime patterns, tried in order.
    """
    iso_timestamp = when(
        _matches_pattern(text, _TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_TYPE)
    )
    return coalesce(
        iso_timestamp, *(_parse_format(text, pattern) for pattern in formats)
    )


def parse_date(text: Column, *formats: str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, falling back to the given Spark datetime patterns."""
    iso_date = when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))
    return coalesce(
        iso_date, *(_parse_format(text, pattern).cast("date") for pattern in formats)
    )


def _parse_format(text: Column, pattern: str) -> Column:
    is_valid = year(try_to_timestamp(text, lit(pattern))).between(MINYEAR, MAXYEAR)
    return when(is_valid, to_timestamp_ntz(text, lit(pattern)))


def parse_day_token(token: Column) -> Column:
    """Parse a ``DDMMYYYY`` file name token into a business date."""
    iso_date = regexp_replace(token, "(..)(..)(....)", "$3-$2-$1")
    return when(_matches_pattern(token, "[0-9]{8}"), parse_date(iso_date))


def parse_day_serial(number: Column) -> Column:
    """Convert an Excel serial number to a date, dropping the fractional time of day."""
    days = number.try_cast("double").try_cast("int")
    is_in_range = days.between(
        (date.min - _SERIAL_EPOCH).days, (date.max - _SERIAL_EPOCH).days
    )
    return when(is_in_range, date_add(lit(_SERIAL_EPOCH), days))
