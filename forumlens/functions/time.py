"""Calendar helpers computed from epoch values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / _MICROS_PER_HOUR) * _MICROS_PER_HOUR)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds; NULL beyond the range of dates."""
    return F.date_from_unix_date(F.floor(ms / 86_400_000).try_cast("int"))


def epoch_ms_to_hour(ms: Column) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(ms / 3_600_000), F.lit(24)).cast("int")
