"""Decoding of sensor messages ``id,ts,temp`` into typed readings.

A message is split on commas and trailing empty fields are dropped, so
``"a,b,,,"`` has two fields.  At least three fields must remain; extra fields are
ignored.  The id is kept exactly as written.  ``ts`` must be an optional sign and
ASCII digits that fit 64 bits.  ``temp`` is trimmed of spaces and must be a
decimal number with an optional exponent; NaN and infinities are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text of the event-time field: sign and ASCII digits, nothing else.
TS_PATTERN = r"^[+-]?[0-9]+\z"
# Accepted text of the temperature field after trimming spaces.
TEMP_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Failure reasons, in the order they are checked.
REASONS = ("null", "fields", "ts", "temp")
# Exact decimal type for temperature arithmetic (sums and differences).
TEMP_DECIMAL = "decimal(38,10)"


def without_trailing(value: Column, sep: str) -> Column:
    """The text without the separators at its end."""
    if len(sep) == 1:
        return F.rtrim(value, F.lit(sep))
    return F.regexp_replace(value, f"(?:{_regex_escape(sep)})+\\z", "")


def message_fields(value: Column, sep: str = ",") -> Column:
    """Fields of a message with trailing empty fields removed; null for a null message."""
    stripped = without_trailing(value, sep)
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, _regex_escape(sep), -1))


def parse_ts(field: Column) -> Column:
    """Epoch seconds from the second field, or null when it is not a 64-bit integer."""
    return F.when(field.rlike(TS_PATTERN), field.try_cast("bigint"))


def parse_temp(field: Column) -> Column:
    """Temperature from the third field, or null when it is not a finite number."""
    text = F.trim(field)
    value = text.try_cast("double")
    return F.when(text.rlike(TEMP_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def bad_reason(value: Column, fields: Column, ts: Column, temp: Column | None) -> Column:
    """The first failed check of a message, or null for a good one.

    Pass ``temp=None`` for jobs that only read the id and the event time.
    """
    reason = (F.when(value.isNull(), F.lit("null"))
              .when(F.size(fields) < 3, F.lit("fields"))
              .when(ts.isNull(), F.lit("ts")))
    if temp is not None:
        reason = reason.when(temp.isNull(), F.lit("temp"))
    return reason


def exact_temp(temp: Column) -> Column:
    """The temperature as an exact decimal, or null where it is too large for one."""
    return temp.try_cast(TEMP_DECIMAL)


def exact_sum(temp: Column) -> Column:
    """Sum that doesn't drift with the order of rows; a plain one where a temperature is too large for that."""
    exact = exact_temp(temp)
    return F.coalesce(F.when(F.count(exact) == F.count(temp), F.try_sum(exact)).cast("double"), F.sum(temp))


def differs_by_more(temp: Column, other: Column, threshold: float) -> Column:
    """Whether two temperatures differ by more than ``threshold``, without rounding errors where they fit a decimal."""
    exact = F.abs(F.try_subtract(exact_temp(temp), exact_temp(other))) > F.lit(threshold).cast(TEMP_DECIMAL)
    return F.coalesce(exact, F.abs(temp - other) > F.lit(threshold))


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in sep)
