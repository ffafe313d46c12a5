"""Which offsets of a topic have landed, as unbroken ranges, to find lost messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import running
from rillet.streaming.batches import StreamJob


class LandingJob(StreamJob):
    """Keeps no messages, only the offset ranges that every stream job keeps."""

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        return {}

    def ranges(self) -> DataFrame:
        """Rows (kafka_partition, first_offset, last_offset, missing_before), the last null for a partition's first range."""
        seen = self.tables.latest("seen", ["kafka_partition", "block"])
        if seen is None:
            return self.spark.createDataFrame([], "kafka_partition int, first_offset long, last_offset long, missing_before long")
        key, order = ["kafka_partition"], [F.col("first")]
        pieces = running(seen.select(*key, F.inline("ranges")), key, order, "first", {"before": ("prev", "last")})
        # A range that goes on in the next block of offsets is in two pieces there.
        begins = F.when(F.col("before") + 1 == F.col("first"), 0).otherwise(1)
        numbered = running(pieces.withColumn("begins", begins), key, order, "first", {"number": ("sum", "begins")})
        missing = F.when(F.col("begins") == 1, F.col("first") - F.col("before") - 1)
        return numbered.groupBy(*key, "number").agg(
            F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.max(missing).alias("missing_before")).drop("number")
