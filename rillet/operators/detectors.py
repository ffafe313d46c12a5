"""Stateful detectors on sensor readings: temperature jumps and the "has not fallen" alert.

Jumps compare a reading with the same sensor's previous reading (an ordered scan).

The no-drop rule keeps, per sensor, the last temperature and at most one
deadline:

- first reading, or a strict rise with no deadline set: arm (deadline = time + interval);
- strict fall: clear the deadline;
- equal reading, or a rise while a deadline is set: nothing;
- when the deadline passes before a reading is applied: alert and clear.

Each deadline depends on the one before it, so the rule is a fold.  A fold
needs no history beyond a *reset point*, where the state is known from the data
alone: a strict fall (which clears any deadline), or a reading by which every
earlier reading that could have armed a deadline (the first reading and strict
rises) is more than one interval old, so any deadline has fired.  A sensor with few
enough readings for one task is passed over as it is.  The readings of others
are cut into segments at reset points with ordered scans, and the reading that
starts the next segment is also handed to the previous one, to fire its pending
deadline.  Segments are dealt to tasks and sorted there.  Either way a task passes over
the readings once with nothing in memory but the last deadline.  So even a sensor
that rises for months without a pause or a fall takes time in proportion to its readings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.readings import differs_by_more
from rillet.operators.scan import CHUNK, Chunking, deal, pick, plan_chunking, running
from rillet.operators.watermarks import watermark_seconds

SECOND = 1_000_000
#: Stands for no time at all.
NEVER = -2**63
#: What a reading does to the deadline: the key's first, a strict rise, a strict fall, neither.
FIRST, RISE, FALL, FLAT = range(4)


def with_jumps(readings: DataFrame, order: list[Column], time_col: str, threshold: float = 10.0,
               key: str = "id", chunking: Chunking | None = None) -> DataFrame:
    """Add ``prev_temp`` and ``jump``: |temp - prev_temp| > threshold on exact decimals."""
    scanned = running(readings, [key], order, time_col, {"prev_temp": ("prev", "temp")},
                      chunking=chunking)
    more = differs_by_more(F.col("temp"), F.col("prev_temp"), threshold)
    jump = F.col("prev_temp").isNotNull() & more
    return scanned.withColumn("jump", F.coalesce(jump, F.lit(False)))


def jump_alerts(readings: DataFrame, order: list[Column], time_col: str, threshold: float = 10.0,
                key: str = "id", chunking: Chunking | None = None) -> DataFrame:
    return with_jumps(readings, order, time_col, threshold, key, chunking).where(F.col("jump"))


def jump_alert_counts(readings: DataFrame, order: list[Column], time_col: str,
                      threshold: float = 10.0, key: str = "id",
                      chunking: Chunking | None = None) -> DataFrame:
    flagged = with_jumps(readings, order, time_col, threshold, key, chunking)
    return flagged.groupBy(key).agg(F.count(F.lit(1)).alias("readings"),
                                    F.count(F.when(F.col("jump"), 1)).alias("alerts"))


def no_drop_alerts(readings: DataFrame, order: list[Column], time_col: str,
                   clock: str = "event_time", interval_seconds: float = 10.0,
                   delay_seconds: float = 2.0, flush: bool = True, key: str = "id",
                   chunking: Chunking | None = None) -> DataFrame:
    """Alerts ``(id, armed, deadline)`` of the no-drop rule, in seconds, or in microseconds of processing time.

    ``clock``:

    - ``"event_time"``: time is ``ts``; ``order`` must be ``(ts, arrival...)``; a reading
      with time > deadline fires it first, one exactly at the deadline is applied first.
    - ``"processing_time"``: the same on ``log_time`` in arrival order.
    - ``"watermark"``: arrival order; on arming the deadline is the reading's watermark
      (``wm_s``, or ``ts - delay`` when null) + interval, and it fires once a reading's
      watermark reaches it.

    ``flush`` fires deadlines still pending at the end of input.
    """
    if clock == "processing_time":
        t, interval = F.unix_micros(F.col("log_time")), int(round(interval_seconds * SECOND))
    elif interval_seconds == int(interval_seconds):
        t, interval = F.col("ts"), int(interval_seconds)
    else:
        raise ValueError("event times are in seconds, so the interval must be a whole number of them")
    if chunking is None:
        chunking = plan_chunking(readings, [key], time_col)
    if not chunking.dealt:
        readings, chunking = deal(readings, [key], chunking, copies=False)
    base = readings.withColumn("__t", t)
    if clock != "watermark":
        base = base.withColumn("wm_s", F.lit(None).cast("bigint"))
    if clock == "watermark":
        base_time, now = F.coalesce(F.col("wm_s"), watermark_seconds(F.col("__t"), delay_seconds)), F.col("wm_s")
    else:
        base_time, now = F.col("__t"), F.try_subtract(F.col("__t"), F.lit(1))  # fires after its deadline, not at it
    base = base.withColumn("__base", base_time).withColumn("__now", now)

    def alerts(rows: DataFrame) -> DataFrame:
        if flush:  # A reading that neither rises nor falls can only fire a deadline, which the next one or the end does too.
            rows = rows.where(F.col("__action") != FLAT)
        steps = rows.select(key, "__seg", "__action", *[F.coalesce(c, F.lit(NEVER)).alias(name) for name, c in (
            ("now", F.col("__now")), ("armed", F.col("__t")), ("deadline", F.try_add("__base", F.lit(interval))))])
        schema = T.StructType([steps.schema[key], steps.schema["armed"], steps.schema["deadline"]])
        return steps.mapInArrow(lambda batches: _fold(batches, flush), schema)

    if chunking.single:
        found = alerts(_whole_keys(base, key, order, [key]))
    else:
        found = alerts(_whole_keys(pick(base, F.col(CHUNK).isNull()), key, order, [key, CHUNK])).unionByName(
            alerts(_segments(pick(base, F.col(CHUNK).isNotNull()), key, order, time_col, interval, clock, chunking)))
    return found.withColumn("armed", F.nullif("armed", F.lit(NEVER)))


def _action() -> Column:
    return F.when(F.col("__n") == 1, FIRST).when(F.col("temp") > F.col("__prev_temp"), RISE) \
        .when(F.col("temp") < F.col("__prev_temp"), FALL).otherwise(FLAT)


def _whole_keys(rows: DataFrame, key: str, order: list[Column], part: list[str]) -> DataFrame:
    """Keys that one task can pass over, each as one sorted segment."""
    w = Window.partitionBy(*part).orderBy(*order)
    numbered = rows.withColumn("__n", F.row_number().over(w)).withColumn("__prev_temp", F.lag("temp").over(w))
    return numbered.withColumn("__action", _action()).withColumn("__seg", F.lit(0).cast("bigint")) \
        .sortWithinPartitions(*part, *order)


def _segments(rows: DataFrame, key: str, order: list[Column], time_col: str, interval: int, clock: str,
              chunking: Chunking) -> DataFrame:
    """Sorted segments between reset points, each with the reading that starts the next one."""
    scanned = running(rows, [key], order, time_col,
                      {"__n": ("count", None), "__prev_temp": ("prev", "temp")}, chunking=chunking)

    # A reading can arm only if it is the key's first or a strict rise; its deadline is
    # its base time + interval.  When every such earlier reading's deadline has passed
    # by reading j, the state at j is known (no deadline), so a segment can start there.
    can_arm = (F.col("__n") == 1) | (F.col("temp") > F.col("__prev_temp"))
    with_base = scanned.withColumn("__arm_base", F.when(can_arm, F.col("__base")))
    with_last = running(with_base, [key], order, time_col, {"__last_arm": ("max_before", "__arm_base")},
                        chunking=chunking)
    due = F.try_add(F.col("__last_arm"), F.lit(interval))
    passed = due <= F.col("wm_s") if clock == "watermark" else due < F.col("__t")
    reset = (F.col("__n") > 1) & ((F.col("temp") < F.col("__prev_temp")) | passed)
    flagged = with_last.withColumn("__reset", F.when(F.coalesce(reset, F.lit(False)), 1).otherwise(0))
    segmented = running(flagged, [key], order, time_col, {"__seg": ("sum", "__reset")},
                        chunking=chunking)

    this = F.struct(F.col("__seg").alias("seg"), _action().alias("action"))
    last = F.struct((F.col("__seg") - 1).alias("seg"), F.lit(FALL).alias("action"))
    dealt = segmented.withColumn("__copy", F.explode(F.when(F.col("__reset") == 1, F.array(this, last))
                                                     .otherwise(F.array(this))))
    return dealt.withColumn("__seg", F.col("__copy.seg")).withColumn("__action", F.col("__copy.action")) \
        .repartition(chunking.tasks(rows.sparkSession), key, "__seg").sortWithinPartitions(key, "__seg", *order)


def _fold(batches: Iterator[pa.RecordBatch], flush: bool) -> Iterator[pa.RecordBatch]:
    """Alerts of sorted segments.  Rows are (key, segment, action, now, armed, deadline if it arms)."""
    group, armed, deadline = (None, None), NEVER, NEVER
    for batch in batches:
        alerts = []
        keys, *numbers = batch.columns
        for key, segment, action, now, start, end in zip(keys.to_pylist(), *[c.to_numpy().tolist() for c in numbers], strict=True):
            if (key, segment) != group:
                if flush and deadline != NEVER:
                    alerts.append((group[0], armed, deadline))
                group, deadline = (key, segment), NEVER
            if deadline != NEVER and now >= deadline:
                alerts.append((key, armed, deadline))
                deadline = NEVER
            if action == FIRST or action == RISE and deadline == NEVER:
                armed, deadline = start, end
            elif action == FALL:
                deadline = NEVER
        key_type = batch.schema.field(0).type
        yield _alerts(alerts, key_type)
    if flush and deadline != NEVER:
        yield _alerts([(group[0], armed, deadline)], key_type)


def _alerts(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (key_type, pa.int64(), pa.int64()), strict=True)],
                                      ["key", "armed", "deadline"])


def no_drop_alerts_seconds(readings: DataFrame, order: list[Column], time_col: str,
                           clock: str = "event_time", **kwargs) -> DataFrame:
    """No-drop alerts with ``armed_at`` and ``deadline`` in epoch seconds."""
    alerts = no_drop_alerts(readings, order, time_col, clock=clock, **kwargs)
    return alerts.select("id", F.col("armed").alias("armed_at"), "deadline")


def no_drop_alerts_timestamps(readings: DataFrame, order: list[Column], time_col: str,
                              **kwargs) -> DataFrame:
    """Processing-time no-drop alerts with ``armed_at`` and ``deadline`` as timestamps."""
    alerts = no_drop_alerts(readings, order, time_col, clock="processing_time", **kwargs)
    return alerts.select("id", F.timestamp_micros("armed").alias("armed_at"),
                         F.timestamp_micros("deadline").alias("deadline"))


def count_with_warnings(readings: DataFrame, order: list[Column], time_col: str,
                        interval_seconds: float = 10.0,
                        chunking: Chunking | None = None) -> DataFrame:
    """Main channel ``count``: running count per sensor; side channel ``warn``: processing-time
    no-drop alerts.  The two channels are one frame tagged by ``channel``."""
    counts = running(readings, ["id"], order, time_col, {"count": ("count", None)},
                     chunking=chunking)
    main = counts.select(F.lit("count").alias("channel"), "id", "kafka_partition", "kafka_offset",
                         "count", F.lit(None).cast("timestamp").alias("armed_at"),
                         F.lit(None).cast("timestamp").alias("deadline"))
    warn = no_drop_alerts_timestamps(readings, order, time_col,
                                     interval_seconds=interval_seconds, chunking=chunking)
    side = warn.select(F.lit("warn").alias("channel"), "id",
                       F.lit(None).cast("int").alias("kafka_partition"),
                       F.lit(None).cast("bigint").alias("kafka_offset"),
                       F.lit(None).cast("bigint").alias("count"), "armed_at", "deadline")
    return main.unionByName(side)
