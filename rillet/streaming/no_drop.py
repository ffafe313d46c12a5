"""The event-time "has not fallen" alert on a stream, judged by each reading's own watermark.

A reading at or behind its watermark is dropped.  The others are applied per sensor in order
of event time, once the watermark has passed them, since then no earlier one can follow;
until then they wait in a table.  What a sensor carries from batch to batch is its last
temperature and at most one deadline, which fires when the watermark reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.topic import ARRIVAL
from rillet.streaming.late_windows import ReadingJob, newest_event_time, with_stream_watermark_column

FIELDS = [("alert", pa.bool_()), ("id", pa.string()), ("last", pa.float64()), ("armed_at", pa.int64()), ("deadline", pa.int64())]
SCHEMA = "alert boolean, id string, last double, armed_at long, deadline long"


def _fold(batches: Iterator[pa.RecordBatch], interval: int, until: int) -> Iterator[pa.RecordBatch]:
    """Alerts, and the state that each sensor ends with, of sorted readings; a sensor's earlier state comes first."""
    sensor, last, armed, deadline = None, None, None, None

    def end() -> list[tuple]:
        if sensor is None:
            return []
        if deadline is not None and deadline <= until:
            return [(True, sensor, None, armed, deadline), (False, sensor, last, None, None)]
        return [(False, sensor, last, armed, deadline)]

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * len(FIELDS)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, FIELDS, strict=True)], [n for n, _ in FIELDS])

    for batch in batches:
        found = []
        names = ("id", "ts", "temp", "armed_at", "deadline")
        for key, ts, temp, old_armed, old_deadline in zip(*[batch[n].to_pylist() for n in names], strict=True):
            if key != sensor:
                found += end()
                sensor, last, armed, deadline = key, None, None, None
            if ts is None:
                last, armed, deadline = temp, old_armed, old_deadline
                continue
            if deadline is not None and ts > deadline:
                found.append((True, sensor, None, armed, deadline))
                armed, deadline = None, None
            if last is None or temp > last and deadline is None:
                armed, deadline = ts, ts + interval
            elif temp < last:
                armed, deadline = None, None
            last = temp
        yield made(found)
    yield made(end())


class NoDropAlertJob(ReadingJob):
    """Alerts (id, armed_at, deadline) in epoch seconds for sensors whose temperature has not fallen for a while."""

    keyed, replaced = {"sensors": ["id"]}, ("newest", "waiting")

    def __init__(self, spark: SparkSession, folder: str, interval_seconds: int = 10, delay_seconds: int = 2):
        super().__init__(spark, folder)
        self.interval, self.delay = interval_seconds, delay_seconds

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        good = self.readings(messages)
        newest = self.keep(newest_event_time(self, good))
        reached, interval = newest.first()["ts"], self.interval
        until = -2**63 if reached is None else reached - self.delay
        rows = with_stream_watermark_column(self, good, self.delay)
        rows = rows.where(F.col("wm_s").isNull() | (F.col("ts") > F.col("wm_s"))).select("id", "ts", "temp", *ARRIVAL)
        waiting, sensors = self.tables.rows("waiting"), self.tables.latest("sensors", ["id"])
        rows = self.keep(rows if waiting is None else rows.unionByName(waiting.drop("batch")))
        settled = rows.where(F.col("ts") <= until)
        steps = settled.select("*", *[F.lit(None).cast("long").alias(c) for c in ("armed_at", "deadline")])
        if sensors is not None:
            touched = sensors.join(settled.select("id").distinct().withColumn("touched", F.lit(True)), "id", "left")
            due = touched.where(F.col("touched") | (F.col("deadline") <= until)).select("id", F.col("last").alias("temp"), "armed_at", "deadline")
            steps = steps.unionByName(due, allowMissingColumns=True)
        # A sensor's earlier state has no event time and comes first, as nulls do.
        done = self.keep(steps.repartition("id").sortWithinPartitions("id", "ts", *ARRIVAL)
                         .select("id", "ts", "temp", "armed_at", "deadline")
                         .mapInArrow(lambda batches: _fold(batches, interval, until), SCHEMA))
        return {"alerts": done.where("alert").select("id", "armed_at", "deadline"), "sensors": done.where("not alert").drop("alert"),
                "waiting": rows.where(F.col("ts") > until), "newest": newest}

    def alerts(self) -> DataFrame:
        """Every alert whose deadline the watermark has reached."""
        return self.tables.rows("alerts").drop("batch")
