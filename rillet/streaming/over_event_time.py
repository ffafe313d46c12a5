"""Running count per sensor in event-time order on a stream, dropping readings at or behind the watermark.

The watermark of a reading is the largest event time among all earlier readings.  A kept
reading is therefore later in event time than all before it, so its count never changes
afterwards: the sensor's kept readings of earlier batches, and those of its own batch up to
its event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.aggregates import event_time_running_count
from rillet.sources.topic import ARRIVAL, arrival_order
from rillet.streaming.late_windows import ReadingJob, newest_event_time, with_stream_watermark_column


class OverEventTimeJob(ReadingJob):
    """Every kept reading with its count, once."""

    keyed, replaced = {"counts": ["id"]}, ("newest",)

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        rows = with_stream_watermark_column(self, self.readings(messages), 0.0)
        # They are held, since the count reads them twice: first to see how many each sensor has.
        kept = self.keep(rows.where(F.col("wm_s").isNull() | (F.col("ts") > F.col("wm_s"))).select("id", "ts", *ARRIVAL))
        counted = event_time_running_count(kept, arrival_order())
        earlier = self.tables.latest("counts", ["id"])
        if earlier is not None:
            counted = counted.join(earlier.withColumnRenamed("cnt", "before"), "id", "left").withColumn(
                "cnt", F.col("cnt") + F.coalesce("before", F.lit(0)))
        counted = self.keep(counted)
        # The newest reading of all is never dropped.
        return {"counted": counted.select("kafka_partition", "kafka_offset", "id", "ts", "cnt"),
                "counts": counted.groupBy("id").agg(F.max("cnt").alias("cnt")), "newest": newest_event_time(self, kept)}

    def rows(self) -> DataFrame:
        """Every kept reading with its count."""
        return self.tables.rows("counted").drop("batch")
