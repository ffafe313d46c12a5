"""Column expressions shared by the operators."""

from rillet.functions.readings import (
    message_fields, parse_ts, parse_temp, bad_reason, exact_temp,
)
from rillet.functions.text import token_array, literal_split
from rillet.functions.timecols import epoch_micros, seconds_to_micros, micros_to_timestamp

__all__ = [
    "message_fields", "parse_ts", "parse_temp", "bad_reason", "exact_temp",
    "token_array", "literal_split",
    "epoch_micros", "seconds_to_micros", "micros_to_timestamp",
]
