"""Time parsing and calendar parts as JVM-side Column expressions (session time zone UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text accepted by the loaders and models: date, `T` or a space, time with optional
# fraction, then `Z`, a +hh:mm / -hh:mm offset, or no zone (read as UTC).
ISO8601_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso8601(text) -> Column:
    """ISO-8601 text to a UTC timestamp; impossible dates and any other text give NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO8601_PATTERN), F.try_to_timestamp(t))


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(_col(ms))


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def iso_weekday(ts) -> Column:
    """Monday = 1 … Sunday = 7."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def day_name(ts) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(ts), "EEEE")


def iso_week(ts) -> Column:
    return F.weekofyear(_col(ts)).cast("int")


def whole_minutes_between(start, end) -> Column:
    """Whole minutes elapsed from `start` to `end`, truncated toward zero."""
    return _trunc_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), MICROS_PER_MINUTE)


def whole_days_between(start, end) -> Column:
    """Whole days elapsed from `start` to `end`, truncated toward zero."""
    return _trunc_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), MICROS_PER_DAY)


def hours_between(start, end) -> Column:
    """Elapsed hours from `start` to `end` as a double (negative when `end` is earlier)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def _trunc_div(num: Column, den: int) -> Column:
    # `%` keeps the dividend's sign, so num - num % den is the multiple of den toward zero and
    # the division below is exact.
    return ((num - num % F.lit(den)) / F.lit(den)).cast("long")


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A timestamp literal; naive values and text are read as UTC."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))