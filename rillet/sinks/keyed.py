"""A keyed table kept current by upserts, stored as parquet under a shared folder.

Each upsert batch is appended under its own ``epoch=<n>`` folder, and the
table's current content is, per key, the row of the latest epoch.  The prior
content, if any, is epoch ``-1``.  A replayed batch appends the same rows to the
same epoch, which leaves the current content unchanged, so nothing is ever
deleted or rewritten.

Every ``snapshot_every`` epochs the current content is appended as a snapshot
(under ``snapshot=<n>``) and recorded in a small ``snapshots`` list; reads start
from the latest snapshot and the epochs after it, so their cost does not grow
with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], snapshot_every: int = 100,
                 order: list[str] | None = None):
        """With ``order``, the row that is last by these columns is current, whichever batch brought it."""
        self.order = list(order or [])
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def seed(self, prior: DataFrame) -> None:
        """Store the table's prior content."""
        self.upsert(prior, -1)

    def upsert(self, rows: DataFrame, epoch: int) -> None:
        """Insert or replace ``rows`` by key as batch ``epoch`` (a replay appends the same rows again)."""
        rows.write.mode("append").parquet(f"{self.path}/data/epoch={int(epoch)}")
        if self.snapshot_every and epoch > 0 and epoch % self.snapshot_every == 0:
            self._snapshot(epoch)

    def _snapshot(self, epoch: int) -> None:
        content = self.current(before_epoch=epoch + 1)
        content.write.mode("append").parquet(f"{self.path}/snapshot={int(epoch)}")
        self.spark.createDataFrame([(int(epoch),)], "epoch long").write.mode("append").parquet(
            f"{self.path}/snapshots")

    def _latest_snapshot(self, before_epoch: int | None):
        try:
            marks = self.spark.read.parquet(f"{self.path}/snapshots")
        except AnalysisException:
            return None
        if before_epoch is not None:
            marks = marks.where(F.col("epoch") < before_epoch)
        return marks.agg(F.max("epoch")).first()[0]

    def current(self, before_epoch: int | None = None) -> DataFrame | None:
        """One row per key: the row of its latest epoch (only epochs before ``before_epoch`` if given)."""
        try:
            stored = self.spark.read.parquet(f"{self.path}/data")
        except AnalysisException:
            return None
        if before_epoch is not None:
            stored = stored.where(F.col("epoch") < before_epoch)
        snapshot = self._latest_snapshot(before_epoch)
        if snapshot is not None:
            base = (self.spark.read.parquet(f"{self.path}/snapshot={snapshot}").distinct()
                    .withColumn("epoch", F.lit(snapshot).cast(stored.schema["epoch"].dataType)))
            stored = base.unionByName(stored.where(F.col("epoch") > snapshot))
        values = [c for c in stored.columns if c not in set(self.keys) | {"epoch"}]
        latest = stored.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.struct(*self.order, "epoch")).alias("__row"))
        return latest.select(*self.keys, *[F.col(f"__row.{c}").alias(c) for c in values])
