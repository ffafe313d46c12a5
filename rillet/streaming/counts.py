"""Counts on a stream: totals per key, and a running count for every occurrence.

Each batch is counted by ordinary aggregations and ordered scans, which split a key that
holds much of the batch, and added to the totals of earlier batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import running
from rillet.streaming.batches import StreamJob


class CountJob(StreamJob):
    """Rows per key so far.  ``rows_of`` makes the rows to count from a batch of messages."""

    def __init__(self, spark: SparkSession, folder: str, rows_of: Callable[[DataFrame], DataFrame], key: str, count: str,
                 write: Callable[[DataFrame, int], None] | None = None):
        """``write`` gets the changed totals of every batch, for a store outside; it must upsert them."""
        super().__init__(spark, folder)
        self.rows_of, self.key, self.count, self.write = rows_of, key, count, write
        self.keyed = {"totals": [key]}

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        return {"totals": self.keep(self.added_up("totals", self.key, self.count, self.rows_of(messages)))}

    def deliver(self, tables: dict[str, DataFrame], batch: int) -> None:
        if self.write:
            self.write(tables["totals"], batch)

    def totals(self) -> DataFrame:
        return self.tables.latest("totals", [self.key])


class RunningCountJob(StreamJob):
    """Every row with how many rows its key has had so far, in the order given; its first column leads the scan."""

    def __init__(self, spark: SparkSession, folder: str, rows_of: Callable[[DataFrame], DataFrame], key: str,
                 order: list[str], landed: bool = True, target_rows: int | None = None):
        super().__init__(spark, folder)
        self.rows_of, self.key, self.order, self.landed, self.target_rows = rows_of, key, order, landed, target_rows
        self.keyed = {"totals": [key]}

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        rows = self.keep(self.rows_of(messages))
        counted = running(rows, [self.key], [F.col(c) for c in self.order], self.order[0], {"count": ("count", None)},
                          target_rows=self.target_rows)
        earlier = self.tables.latest("totals", [self.key])
        if earlier is not None:
            counted = counted.join(earlier.withColumnRenamed("total", "before"), self.key, "left").withColumn(
                "count", F.col("count") + F.coalesce("before", F.lit(0))).drop("before")
        return {"counted": counted, "totals": self.added_up("totals", self.key, "total", rows)}

    def counted(self) -> DataFrame:
        return self.tables.rows("counted").drop("batch")
