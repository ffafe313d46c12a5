"""Late data: classify each (row, window) against the row's watermark, count what windows accept,
and route rows no window accepts to a side output.

For a row with watermark ``wm`` and a window ending at ``e``:

- ``on_time`` when ``wm`` is null or ``wm < e``;
- ``late_allowed`` when ``e <= wm < e + lateness``: counted, and the window emits again;
- ``too_late`` otherwise: not counted in that window.

All comparisons are in whole seconds.  Rows must carry ``wm_s``, the watermark in
seconds (see ``with_watermark_column``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.readings import exact_sum
from rillet.functions.timecols import seconds_to_timestamp


def _later(end: Column, seconds: float) -> Column:
    """``end`` plus whole seconds, or the largest number if that doesn't fit 64 bits."""
    if seconds != int(seconds):
        raise ValueError("the lateness must be a whole number of seconds")
    return F.coalesce(F.try_add(end, F.lit(int(seconds))), F.lit(2**63 - 1))


def lateness_class(wm: Column, end: Column, lateness_seconds: float) -> Column:
    return (F.when(wm.isNull() | (wm < end), F.lit("on_time"))
            .when(wm < _later(end, lateness_seconds), F.lit("late_allowed"))
            .otherwise(F.lit("too_late")))


def with_windows(df: DataFrame, ts_col: str, size: int, slide: int | None = None) -> DataFrame:
    """One row per (row, window) with ``window_start``/``window_end``; windows on integer seconds."""
    slide = slide or size
    first_start = _last_start(F.col(ts_col), slide)
    k = (size + slide - 1) // slide
    starts = F.sequence(F.try_subtract(first_start, F.lit((k - 1) * slide)), first_start, F.lit(slide))
    end = F.try_add(F.col("__start"), F.lit(size))
    return (df.withColumn("__start", F.explode(starts))
            .where((F.col("__start") <= F.col(ts_col)) & (F.col(ts_col) < end))
            .withColumn("window_start", seconds_to_timestamp(F.col("__start")))
            .withColumn("window_end", seconds_to_timestamp(end))
            .withColumn("__end", end)
            .drop("__start"))


def _last_start(ts: Column, slide: int) -> Column:
    """Start of the latest window holding ``ts``; null when it would not fit 64 bits."""
    return F.try_multiply(F.floor(ts / slide), F.lit(slide))


def classify(df: DataFrame, ts_col: str = "ts", size: int = 5, slide: int | None = None,
             lateness_seconds: float = 1.0) -> DataFrame:
    """Each row in each of its windows with ``class``."""
    windows = with_windows(df, ts_col, size, slide)
    return windows.withColumn("class", lateness_class(F.col("wm_s"), F.col("__end"), lateness_seconds)).drop("__end")


def late_window_sum(df: DataFrame, order: list[Column], ts_col: str = "ts", size: int = 5,
                    lateness_seconds: float = 1.0, key: str = "id",
                    value: str = "temp") -> DataFrame:
    """Per key and tumbling window, the sum over counted rows, the first counted arrival's ts,
    and ``late_updates``, the number of late but allowed rows."""
    counted = classify(df, ts_col, size, None, lateness_seconds).where(F.col("class") != "too_late")
    return counted.groupBy(key, "window_start", "window_end").agg(
        F.min_by(F.col(ts_col), F.struct(*order)).alias(ts_col),
        exact_sum(F.col(value)).alias("temp_sum"),
        F.count(F.when(F.col("class") == "late_allowed", 1)).alias("late_updates"))


def late_window_count(df: DataFrame, ts_col: str = "ts", size: int = 30, slide: int = 5,
                      lateness_seconds: float = 2.0, key: str = "id") -> DataFrame:
    """Per key and window, counted rows and late-but-allowed rows."""
    counted = classify(df, ts_col, size, slide, lateness_seconds).where(F.col("class") != "too_late")
    return counted.groupBy(key, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("class") == "late_allowed", 1)).alias("late_updates"))


def late_rows(df: DataFrame, ts_col: str = "ts", size: int = 5, slide: int | None = None,
              lateness_seconds: float = 1.0) -> DataFrame:
    """Rows too late for every one of their windows, that is for the latest one."""
    slide = slide or size
    last_end = F.try_add(_last_start(F.col(ts_col), slide), F.lit(size))
    return df.where(F.col("wm_s").isNotNull() & (F.col("wm_s") >= _later(last_end, lateness_seconds)))


def drop_late_window_count(df: DataFrame, ts_col: str = "ts", size: int = 10,
                           key: str = "id") -> DataFrame:
    """Count per key and tumbling window, dropping rows whose window had closed when they arrived."""
    classified = classify(df, ts_col, size, None, 0.0).where(F.col("class") == "on_time")
    return classified.groupBy(key, "window_start", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
