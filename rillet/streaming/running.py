"""Per-row running values on a stream, with a small carry in keyed state.

Spark's streaming engine has no ordered window, so running counts, sums,
maxima, first and previous values per key are computed with
``applyInPandasWithState``: within a micro-batch the rows of a key are sorted by
their order columns and the running values are computed with vectorized pandas,
starting from the carry left by earlier batches (count, sum, extreme, first and
last values).  The work for a key per batch is bounded by the batch size.  The
kinds match ``rillet.operators.scan.keyed_scan``, so batch and stream agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.functions.readings import differs_by_more

KINDS = ("count", "sum", "max", "min", "max_before", "first", "prev")


def _carry_fields(specs: dict[str, tuple[str, str | None]], dtypes: dict[str, str]) -> list[tuple[str, str]]:
    fields = [("__seen", "bigint")]
    for name, (kind, col) in specs.items():
        if kind == "count":
            continue
        if kind == "sum":
            fields.append((f"c_{name}", "double"))
        elif kind in ("max", "min", "max_before"):
            fields.append((f"c_{name}", dtypes[col]))
        elif kind in ("first", "prev"):
            fields.append((f"c_{name}", dtypes[col]))
    return fields


def stream_running(stream: DataFrame, key: str, order: list[str],
                   specs: dict[str, tuple[str, str | None]], keep: list[str]) -> DataFrame:
    """Append one row per input row with ``keep`` columns, ``key`` and the running ``specs``."""
    for kind, _ in specs.values():
        if kind not in KINDS:
            raise ValueError(f"unknown running kind {kind!r}")
    dtypes = dict(stream.dtypes)
    inputs = [c for _, c in specs.values() if c]
    cols = list(dict.fromkeys(keep + [key] + order + inputs))
    out_cols = list(dict.fromkeys(keep + [key]))
    out_types = {name: ("bigint" if kind == "count" else "double" if kind == "sum" else dtypes[col])
                 for name, (kind, col) in specs.items()}
    out_schema = ", ".join([f"`{c}` {dtypes[c]}" for c in out_cols] +
                           [f"`{n}` {t}" for n, t in out_types.items()])
    carry = _carry_fields(specs, dtypes)
    state_schema = ", ".join(f"`{n}` {t}" for n, t in carry)

    def step(key_value: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        # Self-contained (no helpers of this package) so executors need only pandas and numpy.
        def plain(value):
            if value is None or (isinstance(value, float) and np.isnan(value)):
                return None
            return value.item() if hasattr(value, "item") else value

        prior = dict(zip([n for n, _ in carry], state.get)) if state.exists else {}
        frame = pd.concat(list(batches), ignore_index=True)
        frame = frame.sort_values(order, kind="stable").reset_index(drop=True)
        seen = int(prior.get("__seen") or 0)
        new_carry = {"__seen": seen + len(frame)}
        for name, (kind, col) in specs.items():
            old = prior.get(f"c_{name}")
            if kind == "count":
                frame[name] = np.arange(seen + 1, seen + len(frame) + 1, dtype="int64")
                continue
            values = frame[col]
            if kind == "sum":
                run = values.astype("float64").cumsum() + (old or 0.0)
                frame[name] = run
                new_carry[f"c_{name}"] = float(run.iloc[-1])
            elif kind in ("max", "min", "max_before"):
                run = values.cummax() if kind != "min" else values.cummin()
                if old is not None:
                    run = run.clip(lower=old) if kind != "min" else run.clip(upper=old)
                if kind == "max_before":
                    frame[name] = run.shift(1)
                    if old is not None:
                        frame.loc[0, name] = old
                else:
                    frame[name] = run
                new_carry[f"c_{name}"] = run.iloc[-1]
            elif kind == "first":
                first = old if seen else values.iloc[0]
                frame[name] = first
                new_carry[f"c_{name}"] = first
            elif kind == "prev":
                frame[name] = values.shift(1)
                frame.loc[0, name] = old if seen else None
                new_carry[f"c_{name}"] = values.iloc[-1]
        state.update(tuple(plain(new_carry.get(n)) for n, _ in carry))
        yield frame[out_cols + list(specs)]

    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_counts(stream: DataFrame, key: str, order: list[str], keep: list[str],
                   out: str = "count") -> DataFrame:
    """One row per input row: ``keep`` columns, the key and its count so far."""
    return stream_running(stream, key, order, {out: ("count", None)}, keep)


ARRIVAL = ["log_time", "kafka_partition", "kafka_offset"]
READING_KEEP = ["kafka_partition", "kafka_offset"]


def stream_over_arrival(readings: DataFrame) -> DataFrame:
    """Per reading: the sensor's count and maximum so far in arrival order."""
    return stream_running(readings, "id", ARRIVAL, {"cnt": ("count", None), "max_temp": ("max", "temp")},
                          READING_KEEP)


def stream_rolling_max(readings: DataFrame) -> DataFrame:
    """Per reading: maximum so far, with the ts of the sensor's first reading."""
    return stream_running(readings, "id", ARRIVAL, {"ts": ("first", "ts"), "max_temp": ("max", "temp")},
                          READING_KEEP)


def stream_reduce_latest_max(readings: DataFrame) -> DataFrame:
    """Per reading: maximum so far beside the reading's own ts."""
    return stream_running(readings, "id", ARRIVAL, {"max_temp": ("max", "temp")}, READING_KEEP + ["ts"])


def stream_jumps(readings: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per reading: the previous temperature and whether it jumped by more than ``threshold``."""
    with_prev = stream_running(readings, "id", ARRIVAL, {"prev_temp": ("prev", "temp")},
                               READING_KEEP + ["temp"])
    more = differs_by_more(F.col("temp"), F.col("prev_temp"), threshold)
    return with_prev.withColumn("jump", F.coalesce(
        F.col("prev_temp").isNotNull() & more, F.lit(False)))


def stream_row_windows(readings: DataFrame, size: int = 5, slide: int | None = None) -> DataFrame:
    """Row-count windows per sensor: a tumbling window closes at every ``size``-th row; with
    ``slide`` every ``slide``-th row emits the count of the last up to ``size`` rows."""
    numbered = stream_running(readings, "id", ARRIVAL, {"row_no": ("count", None)}, [])
    if slide is None:
        return numbered.where(F.col("row_no") % size == 0).select(
            "id", ((F.col("row_no") - 1) / size).cast("bigint").alias("window_no"),
            F.lit(size).cast("bigint").alias("cnt"))
    return numbered.where(F.col("row_no") % slide == 0).select(
        "id", "row_no", F.least(F.col("row_no"), F.lit(size)).cast("bigint").alias("cnt"))


def stream_max_changelog(readings: DataFrame) -> DataFrame:
    """The running maximum per sensor as withdraw/add rows."""
    scanned = stream_running(readings, "id", ARRIVAL, {"__before": ("max_before", "temp")},
                             READING_KEEP + ["temp"])
    prev, cur = F.col("__before"), F.col("temp")
    add = F.struct(F.lit(True).alias("is_add"), cur.alias("max_temp"))
    withdraw = F.struct(F.lit(False).alias("is_add"), prev.alias("max_temp"))
    changes = (F.when(prev.isNull(), F.array(add)).when(cur > prev, F.array(withdraw, add))
               .otherwise(F.array().cast("array<struct<is_add:boolean,max_temp:double>>")))
    return scanned.select(*READING_KEEP, "id", F.inline(changes)).select(
        *READING_KEEP, "is_add", "id", "max_temp")


def stream_repeat_words(tokens: DataFrame, seen: DataFrame) -> DataFrame:
    """Tokens whose word was in the stored set, or seen earlier in the stream."""
    counted = running_counts(tokens, "word", ARRIVAL + ["pos"], ["kafka_partition", "kafka_offset", "pos"])
    known = seen.select("word").distinct().withColumn("__known", F.lit(True))
    joined = counted.join(known, "word", "left")
    return joined.where((F.col("count") > 1) | F.col("__known").isNotNull()).select(
        "kafka_partition", "kafka_offset", "pos", "word")


def stream_first_occurrences(tokens: DataFrame) -> DataFrame:
    """Each word's first token ever: the token whose running count of its word is 1."""
    counted = running_counts(tokens, "word", ARRIVAL + ["pos"],
                             ["log_time", "kafka_partition", "kafka_offset", "pos"])
    return counted.where(F.col("count") == 1).select("word", "log_time", "kafka_partition",
                                                      "kafka_offset", "pos")
