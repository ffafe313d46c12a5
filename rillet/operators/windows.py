"""Group windows: tumbling, sliding and session windows on event or processing time, and row-count windows.

Time windows are half-open and aligned to the epoch; empty windows emit nothing.
Tumbling windows are aggregated with a map-side combine, so a hot key costs no more than
others.  For sliding windows, rows are first dealt by key and hour (``deal_by_hour``), so that
each crosses the network once and not once for each of its windows.  Batch session windows
are found with the ordered scan (a session starts where time jumps by more than
the gap), which never sorts a whole key in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.readings import exact_sum
from rillet.functions.timecols import duration_seconds
from rillet.operators.scan import Chunking, deal, plan_chunking, running, time_micros_of


HOUR = 3600


def _flatten(df: DataFrame, window_col: str = "w") -> DataFrame:
    return (df.withColumn("window_start", F.col(f"{window_col}.start"))
              .withColumn("window_end", F.col(f"{window_col}.end")).drop(window_col))


def _hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / HOUR)


def deal_by_hour(df: DataFrame, key: str, time_col: str, size: str, copies: bool = False) -> DataFrame:
    """The rows dealt by key and ``hour``: every hour in which a window of ``size`` with the row may start.

    Few rows get two hours.  With ``copies``, rows that are equal in all columns count once.  The rows go to
    the session's full number of shuffle partitions, since a task holds each of them once for every window.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    time = F.unix_seconds(F.col(time_col).cast("timestamp"))
    hours = F.array_distinct(F.array(*[F.floor(t / HOUR) for t in (time - math.ceil(duration_seconds(size)), time)]))
    dealt = df.where(F.col(time_col).isNotNull()).withColumn("hour", F.explode(hours)).repartition(parts, key, "hour")
    return dealt.distinct() if copies else dealt


def slide_agg(df: DataFrame, key: str, time_col: str, size: str, slide: str, aggs: list[Column], copies: bool = False) -> DataFrame:
    """Aggregate per key and sliding window.

    Rows are copied to their windows with a generator, which leaves them where they were dealt;
    after a sliding ``F.window`` Spark would shuffle all copies again.
    """
    length, step = (int(round(duration_seconds(d) * 1_000_000)) for d in (size, slide))
    dealt = deal_by_hour(df, key, time_col, size, copies)
    time = F.unix_micros(F.col(time_col).cast("timestamp"))
    last = time - F.pmod(time, F.lit(step))
    starts = F.sequence(last - F.lit((math.ceil(length / step) - 1) * step), last, F.lit(step))
    placed = dealt.withColumn("__start", F.explode(starts)).withColumn("window_start", F.timestamp_micros("__start"))
    inside = (F.col("__start") + F.lit(length) > time) & (F.col("hour") == _hour(F.col("window_start")))
    grouped = placed.where(inside).groupBy(key, "hour", "window_start").agg(*aggs)
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(length))
    return grouped.select(key, "window_start", end.alias("window_end"), *[c for c in grouped.columns if c not in {key, "hour", "window_start"}])


def time_window_agg(df: DataFrame, keys: list[str], time_col: str, size: str,
                    aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window."""
    window = F.window(time_col, size)
    grouped = df.groupBy(*keys, window.alias("w")).agg(*aggs)
    flat = _flatten(grouped)
    return flat.select(*keys, "window_start", "window_end",
                       *[c for c in flat.columns if c not in set(keys) | {"window_start", "window_end"}])


def tumble_count(df: DataFrame, time_col: str = "rt", size: str = "10 seconds",
                 key: str = "id", out: str = "cnt") -> DataFrame:
    return time_window_agg(df, [key], time_col, size, [F.count(F.lit(1)).alias(out)])


def tumble_sum(df: DataFrame, time_col: str = "rt", size: str = "10 seconds",
               key: str = "id", value: str = "temp", out: str = "temp_sum") -> DataFrame:
    """Sum per key and window, computed on exact decimals so the result is order independent."""
    total = exact_sum(F.col(value)).alias(out)
    return time_window_agg(df, [key], time_col, size, [total])


def slide_count(df: DataFrame, time_col: str = "rt", size: str = "10 seconds",
                slide: str = "5 seconds", key: str = "id", out: str = "cnt", copies: bool = False) -> DataFrame:
    return slide_agg(df, key, time_col, size, slide, [F.count(F.lit(1)).alias(out)], copies)


def slide_sum(df: DataFrame, time_col: str = "rt", size: str = "30 seconds",
              slide: str = "5 seconds", key: str = "id", value: str = "temp",
              out: str = "temp_sum", copies: bool = False) -> DataFrame:
    return slide_agg(df, key, time_col, size, slide, [exact_sum(F.col(value)).alias(out)], copies)


def tumble_sum_record(df: DataFrame, order: list[Column], time_col: str = "rt",
                      size: str = "50 seconds", key: str = "id", value: str = "temp",
                      ts: str = "ts") -> DataFrame:
    """A window's sum as a reading: ``ts`` of the window's first arrival and the summed ``temp``."""
    aggs = [F.min_by(F.col(ts), F.struct(*order)).alias(ts),
            exact_sum(F.col(value)).alias(value)]
    return time_window_agg(df, [key], time_col, size, aggs)


def session_windows(df: DataFrame, time_col: str, gap_seconds: float, key: str = "id",
                    aggs: list[Column] | None = None, order_tiebreak: list[Column] | None = None,
                    chunking: Chunking | None = None) -> DataFrame:
    """Sessions per key: sorted by time, a session starts where time exceeds the previous by more than the gap.

    Rows exactly one gap apart, and rows with equal time, share a session.
    Returns ``window_start`` (first time), ``window_end`` (last time + gap), ``cnt``
    and the extra ``aggs``.  On a stream use ``stream_session_windows``.
    """
    gap = int(round(gap_seconds * 1_000_000))
    if chunking is None:
        chunking = plan_chunking(df, [key], time_col)
    if not chunking.dealt:
        df, chunking = deal(df, [key], chunking, copies=False)
    base = df.withColumn("__t", time_micros_of(df, time_col))
    order = [F.col("__t")] + list(order_tiebreak or [])
    with_prev = running(base, [key], order, time_col, {"__prev_t": ("prev", "__t")},
                        chunking=chunking)
    starts = with_prev.withColumn(
        "__start", F.when(F.col("__prev_t").isNull() | (F.col("__t") - F.col("__prev_t") > gap),
                          F.col("__t")))
    sessions = running(starts, [key], order, time_col, {"__session": ("max", "__start")},
                       chunking=chunking)
    grouped = sessions.groupBy(key, "__session").agg(
        F.max("__t").alias("__last"), F.count(F.lit(1)).alias("cnt"), *(aggs or []))
    return (grouped
            .withColumn("window_start", F.timestamp_micros(F.col("__session")))
            .withColumn("window_end", F.timestamp_micros(F.col("__last") + F.lit(gap)))
            .drop("__session", "__last")
            .select(key, "window_start", "window_end", "cnt",
                    *[c for c in grouped.columns if c not in {key, "__session", "__last", "cnt"}]))


def stream_session_windows(df: DataFrame, time_col: str, gap: str, key: str = "id") -> DataFrame:
    """Streaming session count per key with Spark's ``session_window`` (append mode, after a watermark)."""
    grouped = df.groupBy(key, F.session_window(time_col, gap).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt"))
    return _flatten(grouped).select(key, "window_start", "window_end", "cnt")


def row_tumble_count(df: DataFrame, order: list[Column], time_col: str, size: int = 5,
                     key: str = "id", chunking: Chunking | None = None) -> DataFrame:
    """Every ``size`` consecutive rows of a key form a window; a partial tail is never emitted."""
    numbered = running(df, [key], order, time_col, {"__n": ("count", None)}, chunking=chunking)
    # A window is full exactly if it has a last row.
    return numbered.where(F.col("__n") % size == 0).select(
        key, F.floor((F.col("__n") - 1) / size).cast("bigint").alias("window_no"), F.lit(size).cast("bigint").alias("cnt"))


def row_slide_count(df: DataFrame, order: list[Column], time_col: str, size: int = 5,
                    slide: int = 2, key: str = "id", chunking: Chunking | None = None) -> DataFrame:
    """Every ``slide``-th row of a key, the count of the last up to ``size`` rows."""
    numbered = running(df, [key], order, time_col, {"row_no": ("count", None)}, chunking=chunking)
    return (numbered.where(F.col("row_no") % slide == 0)
            .select(key, "row_no", F.least(F.col("row_no"), F.lit(size)).cast("bigint").alias("cnt")))
