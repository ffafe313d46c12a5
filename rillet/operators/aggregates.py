"""Grouped and running aggregates over readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scan import CHUNK, Chunking, deal, plan_chunking, running


def group_count(df: DataFrame, key: str = "id", column: str | None = None,
                out: str = "ct") -> DataFrame:
    """Rows per key (non-null ``column`` values when given); map-side combined, so hot keys are cheap."""
    counted = F.count(F.col(column)) if column else F.count(F.lit(1))
    return df.groupBy(key).agg(counted.alias(out))


def group_max(df: DataFrame, key: str = "id", value: str = "temp",
              out: str = "max_temp") -> DataFrame:
    return df.groupBy(key).agg(F.max(value).alias(out))


def running_count(df: DataFrame, key: list[str], order: list[Column], time_col: str,
                  out: str = "count", chunking: Chunking | None = None) -> DataFrame:
    """Rows of the key so far, including this one: 1, 2, 3, ..."""
    return running(df, key, order, time_col, {out: ("count", None)}, chunking=chunking)


def running_sum(df: DataFrame, key: list[str], value: str, order: list[Column], time_col: str,
                out: str = "total", chunking: Chunking | None = None) -> DataFrame:
    return running(df, key, order, time_col, {out: ("sum", value)}, chunking=chunking)


def over_arrival(df: DataFrame, order: list[Column], time_col: str, key: str = "id",
                 value: str = "temp", chunking: Chunking | None = None) -> DataFrame:
    """Per row: the key's row count and maximum so far in arrival order."""
    return running(df, [key], order, time_col,
                   {"cnt": ("count", None), "max_temp": ("max", value)}, chunking=chunking)


def rolling_max(df: DataFrame, order: list[Column], time_col: str, key: str = "id",
                value: str = "temp", ts: str = "ts", chunking: Chunking | None = None) -> DataFrame:
    """Per row: maximum so far; ``ts`` becomes that of the key's first row."""
    out = running(df, [key], order, time_col,
                  {"max_temp": ("max", value), "__first_ts": ("first", ts)}, chunking=chunking)
    return out.withColumn(ts, F.col("__first_ts")).drop("__first_ts")


def reduce_latest_max(df: DataFrame, order: list[Column], time_col: str, key: str = "id",
                      value: str = "temp", chunking: Chunking | None = None) -> DataFrame:
    """Per row: maximum so far beside the row's own ``ts``, even when that is older."""
    return running(df, [key], order, time_col, {"max_temp": ("max", value)}, chunking=chunking)


def event_time_running_count(df: DataFrame, arrival: list[Column], key: str = "id", ts: str = "ts",
                             out: str = "cnt", chunking: Chunking | None = None) -> DataFrame:
    """Per row, the key's rows with time <= its time (a RANGE frame: equal times count together).

    A running count in ``(ts, arrival)`` order, then the largest count among rows of the
    same key and time; that second window is partitioned by ``(key, ts)``, never by key alone.
    Rows of the same time share a chunk, so they needn't be shuffled again.
    """
    if chunking is None:
        chunking = plan_chunking(df, [key], ts)
    if not chunking.dealt:
        df, chunking = deal(df, [key], chunking, copies=False)
    same = [key, ts] if chunking.single else [key, CHUNK, ts]
    numbered = running(df, [key], [F.col(ts)] + list(arrival), ts, {"__n": ("count", None)},
                       chunking=chunking)
    return numbered.withColumn(out, F.max("__n").over(Window.partitionBy(*same))).drop("__n")
