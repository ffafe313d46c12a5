"""Event time, processing time and the per-row watermark.

The watermark of a row is the largest event time among all rows that arrived
strictly before it, across every key and partition, minus a delay; the first
row has none.  On a batch frame it is computed with the two-level scan of
``rillet.operators.scan`` (no single-task global window).  On a stream,
``with_stream_watermark`` uses Spark's own watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.timecols import MAX_SECONDS, MIN_SECONDS, seconds_to_micros, seconds_to_timestamp
from rillet.operators.scan import Chunking, running


# Seconds whose microseconds, less any delay, fit 64 bits.
MOST_SECONDS = 9_000_000_000_000


def _within(value: Column, low: int, high: int) -> Column:
    """The value, moved to the nearest bound if it is outside; null stays null."""
    return F.when(value < low, F.lit(low)).when(value > high, F.lit(high)).otherwise(value)


def watermark_seconds(newest: Column, delay_seconds: float) -> Column:
    """The watermark in whole seconds after event time ``newest``; null stays null."""
    if delay_seconds != int(delay_seconds):
        raise ValueError("the delay must be a whole number of seconds")
    newest = newest.cast("bigint")
    return F.when(newest.isNotNull(), F.coalesce(F.try_subtract(newest, F.lit(int(delay_seconds))), F.lit(-2**63)))


def with_event_time(df: DataFrame, ts_col: str = "ts", out: str = "rt") -> DataFrame:
    """``rt``: epoch seconds as a timestamp."""
    return df.withColumn(out, seconds_to_timestamp(F.col(ts_col)))


def with_processing_time(df: DataFrame, out: str = "pt", clock: str | None = None) -> DataFrame:
    """``pt``: the stored arrival time in ``clock`` when given, else the current time."""
    value = F.col(clock) if clock else F.current_timestamp()
    return df.withColumn(out, value)


def with_watermark_column(df: DataFrame, order: list[Column], arrival_time: str,
                          ts_col: str = "ts", delay_seconds: float = 2.0,
                          out: str = "wm", keep_seconds: str | None = None,
                          chunking: Chunking | None = None) -> DataFrame:
    """Attach the watermark in force when each row arrived.

    ``order`` is the arrival order and must start with ``arrival_time``.
    ``out`` is a timestamp; ``keep_seconds`` names an optional bigint copy in whole seconds, which
    also holds event times that no timestamp can.  It needs a delay of whole seconds.
    """
    scanned = running(df, [], order, arrival_time, {"__prior_max": ("max_before", ts_col)},
                      chunking=chunking)
    if keep_seconds:
        scanned = scanned.withColumn(keep_seconds, watermark_seconds(F.col("__prior_max"), delay_seconds))
    # Event times beyond what microseconds or timestamps can hold count as the nearest that fits.
    newest = _within(F.col("__prior_max").cast("bigint"), -MOST_SECONDS, MOST_SECONDS)
    micros = seconds_to_micros(newest) - F.lit(int(round(delay_seconds * 1_000_000)))
    out_df = scanned.withColumn(out, F.timestamp_micros(
        _within(micros, MIN_SECONDS * 1_000_000, MAX_SECONDS * 1_000_000)))
    return out_df.drop("__prior_max")


def with_stream_watermark(df: DataFrame, rt_col: str = "rt", delay: str = "2 seconds") -> DataFrame:
    """Spark's streaming watermark on ``rt``."""
    return df.withWatermark(rt_col, delay)
