"""Time helpers: everything is computed on integer epoch units, never on local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range a timestamp can hold.
MIN_SECONDS = -62135596800
MAX_SECONDS = 253402300799


def seconds_to_micros(seconds: Column) -> Column:
    """Microseconds of epoch seconds; null when the result would overflow."""
    return F.try_multiply(seconds.cast("bigint"), F.lit(MICROS))


def seconds_to_timestamp(seconds: Column) -> Column:
    """A timestamp from epoch seconds; null outside the years 1 to 9999."""
    return F.when(seconds.between(MIN_SECONDS, MAX_SECONDS), F.timestamp_seconds(seconds))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def duration_seconds(text: str | int | float) -> float:
    """Seconds in a duration given as a number or as ``"5 seconds"``/``"2 minutes"``/``"1 hour"``."""
    if isinstance(text, (int, float)):
        return float(text)
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 0.001, "second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return float(amount) * scale
