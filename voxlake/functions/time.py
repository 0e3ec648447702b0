"""Time buckets computed from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(epoch_seconds) -> Column:
    """Epoch seconds (double) truncated toward zero; NULL for NULL or out-of-range values."""
    return _col(epoch_seconds).try_cast("long")


def event_time(epoch_seconds) -> Column:
    """The whole seconds of an epoch-seconds double as a timestamp."""
    return F.timestamp_seconds(whole_seconds(epoch_seconds))


def epoch_timestamp(epoch_seconds) -> Column:
    """Epoch seconds (double) as a timestamp truncated to microseconds."""
    return F.timestamp_micros(F.floor(_col(epoch_seconds) * MICROS_PER_SECOND).try_cast("long"))


def epoch_seconds(ts) -> Column:
    """A timestamp as epoch seconds (double, microsecond precision)."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def floor_to(ts, micros: int) -> Column:
    """Start of the fixed-length bucket (minute, hour) holding ``ts``."""
    u = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(u / F.lit(micros)).cast("long") * F.lit(micros))


def minute_start(ts) -> Column:
    return floor_to(ts, MICROS_PER_MINUTE)


def hour_start(ts) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_text(ts, zone: str, pattern: str) -> Column:
    """Wall-clock text of an instant in ``zone`` (the session must run on UTC)."""
    return F.date_format(F.from_utc_timestamp(_col(ts), zone), pattern)
