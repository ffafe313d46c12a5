"""Tables that a stream's micro-batches fill together: all that a batch writes counts, or nothing of it.

A batch first writes its rows of every table, each under a name of its own attempt, and then
one small commit record.  Readers see only what has one.  So a batch that stopped half-way
leaves nothing behind that counts, and a batch that is handed over again after its commit is
skipped.  Nothing is deleted or rewritten.

``StreamJob`` adds which messages have come: for each topic partition the ranges of offsets
seen so far, so that a message that lands again counts once, however late it comes.  Ranges
that touch become one, so this stays small while the topic grows.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rillet.operators.scan import CHUNK, DEFAULT_TARGET_ROWS, Chunking, deal, plan_chunking
from rillet.session import parallelism
from rillet.sources.topic import MESSAGE_KEY
from rillet.streaming.runner import run_available

#: Batches after which a keyed table is written whole again, so that reading it stays cheap.
WHOLE_EVERY = 50
#: Offsets whose ranges lie in one row.
BLOCK = 65_536


class BatchTables:
    """The committed tables in a folder.  Only one process may write to it at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas: dict[str, T.StructType] = {}
        try:  # one small row for each batch
            found = spark.read.schema("batch long, attempt string, tables array<string>, whole array<string>").parquet(
                f"{self.folder}/commits").collect()
        except AnalysisException:
            found = []
        self.commits = {r.batch: (r.attempt, r.tables, r.whole) for r in found}

    def is_done(self, batch: int) -> bool:
        """Whether the batch has been committed."""
        return batch in self.commits

    def commit(self, batch: int, tables: dict[str, DataFrame], whole: tuple[str, ...] = ()) -> None:
        """Append rows to some tables, all or none; those named in ``whole`` replace all earlier rows."""
        attempt = f"a{uuid.uuid4().hex[:12]}"
        for name, rows in tables.items():
            rows.write.parquet(self._path(name, batch, attempt))
            self.schemas[name] = rows.schema
        names = [F.array(*map(F.lit, some)).cast("array<string>").alias(column) for column, some in (("tables", tables), ("whole", whole))]
        self.spark.range(1).select(F.lit(int(batch)).cast("long").alias("batch"), F.lit(attempt).alias("attempt"), *names) \
            .coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")
        self.commits[int(batch)] = attempt, list(tables), list(whole)

    def _path(self, name: str, batch: int, attempt: str) -> str:
        return f"{self.folder}/{name}/batch={int(batch)}/attempt={attempt}"

    def rows(self, name: str) -> DataFrame | None:
        """All committed rows of a table with their ``batch``, or None before the first."""
        start = max((b for b, (_, _, whole) in self.commits.items() if name in whole), default=-1)
        paths = [self._path(name, b, attempt) for b, (attempt, tables, _) in self.commits.items() if b >= start and name in tables]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.folder}/{name}")
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        return reader.parquet(*paths).drop("attempt")

    def latest(self, name: str, keys: list[str]) -> DataFrame | None:
        """One row per key: the one of its latest batch."""
        rows = self.rows(name)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in {*keys, "batch"}]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("row"))
        return newest.select(*keys, *[F.col("row")[c].alias(c) for c in values])


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """Rows (kafka_partition, block, first, last) with ranges that overlap or touch made one, within each block.

    If the rows have been dealt to chunks, this is done within each chunk, which they keep.
    """
    keys = [c for c in (CHUNK, "kafka_partition", "block") if c in ranges.columns]
    by_first = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached + 1, 0).otherwise(1)
    numbered = ranges.withColumn("begins", begins).withColumn("number", F.sum("begins").over(by_first))
    return numbered.groupBy(*keys, "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


class StreamJob:
    """Base of jobs over a stream of landed messages, which handle each message once.

    A job says in ``outputs`` which rows a batch adds to which tables.  Those in ``keyed``, with their
    keys, hold the latest row per key; a batch gives only the keys that change.
    """

    keyed: dict[str, list[str]] = {}
    #: Tables that every batch writes whole.
    replaced: tuple[str, ...] = ()
    #: Whether the input is landed messages; other input, such as lines of files, is taken as it comes.
    landed = True
    #: Whether messages are dealt in chunks of their arrival time, for jobs that go over them in that order.
    by_arrival = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = BatchTables(spark, folder)
        self._kept: list[DataFrame] = []

    def keep(self, rows: DataFrame) -> DataFrame:
        """The rows, held until the batch has been committed, since several tables need them."""
        self._kept.append(rows.persist())
        return rows

    def deliver(self, tables: dict[str, DataFrame], batch: int) -> None:
        """Pass a batch's rows on to stores outside, before the commit.

        If the batch stops after it, the same rows are passed on again, so writes must be upserts.
        """

    def read(self, messages: DataFrame) -> DataFrame:
        """What ``outputs`` needs of each message, worked out once and held until the batch has been committed."""
        return messages

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        """The rows that new messages add to each table."""
        raise NotImplementedError

    def _new_messages(self, landed: DataFrame) -> DataFrame:
        """The messages of a batch that no earlier one had, each once, with their ``block``.

        A large batch goes to as many tasks as its number of messages needs.
        """
        if self.by_arrival:
            # Chunks go to tasks by hash.  With many small ones and twice the tasks, even the fullest task has about its share.
            chunking = plan_chunking(landed, [], "log_time", DEFAULT_TARGET_ROWS // 4, min_chunks=4 * parallelism(self.spark))
            chunking = replace(chunking, rows=2 * chunking.rows)
        else:
            chunking = Chunking(rows=landed.count())
        if chunking.single and not chunking.large(self.spark):
            once = landed.distinct()
        else:
            once, _ = deal(landed, MESSAGE_KEY if chunking.single else [], chunking)
        messages = once.withColumn("block", F.floor(F.col("kafka_offset") / BLOCK))
        seen = self.tables.latest("seen", ["kafka_partition", "block"])
        if seen is None:
            return messages
        has = F.exists("ranges", lambda r: F.col("kafka_offset").between(r["first"], r["last"]))
        return messages.join(seen, ["kafka_partition", "block"], "left").where(~F.coalesce(has, F.lit(False))).drop("ranges")

    def _seen(self, messages: DataFrame) -> DataFrame:
        """The offset ranges of every block that the messages touch, with those of earlier batches."""
        dealt = [c for c in messages.columns if c == CHUNK]
        ranges = messages.select("kafka_partition", "block", F.col("kafka_offset").alias("first"), F.col("kafka_offset").alias("last"), *dealt)
        if dealt:  # offsets rise with arrival, so a chunk has few ranges, and only these are shuffled
            ranges = merged_ranges(ranges).drop(CHUNK)
        earlier = self.tables.latest("seen", ["kafka_partition", "block"])
        if earlier is not None:
            touched = ranges.select("kafka_partition", "block").distinct()
            ranges = ranges.unionByName(earlier.join(touched, ["kafka_partition", "block"], "left_semi").select(
                "kafka_partition", "block", F.inline("ranges")))
        return merged_ranges(ranges).groupBy("kafka_partition", "block").agg(
            F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))

    def process(self, landed: DataFrame, batch: int) -> None:
        """Handle one micro-batch; one that has been committed before changes nothing."""
        if self.tables.is_done(batch):
            return
        try:
            messages = self.keep(self.read(self._new_messages(landed) if self.landed else landed))
            tables = self.outputs(messages.drop("block"), batch)
            self.deliver(tables, batch)
            keyed, whole = dict(self.keyed), self.replaced
            if self.landed:
                tables["seen"], keyed["seen"] = self._seen(messages), ["kafka_partition", "block"]
            if batch and batch % WHOLE_EVERY == 0:
                tables |= {name: self._with_earlier(name, tables[name], keyed[name]) for name in keyed}
                whole += tuple(keyed)
            self.tables.commit(batch, tables, whole)
        finally:
            while self._kept:
                self._kept.pop().unpersist()

    def _with_earlier(self, name: str, changed: DataFrame, keys: list[str]) -> DataFrame:
        earlier = self.tables.latest(name, keys)
        if earlier is None:
            return changed
        return changed.unionByName(earlier.join(changed.select(*keys), keys, "left_anti"))

    def added_up(self, name: str, key: str, count: str, rows: DataFrame) -> DataFrame:
        """For each key among the rows, how many rows it has had so far, as rows for the keyed table ``name``."""
        new, earlier = rows.groupBy(key).agg(F.count(F.lit(1)).alias(count)), self.tables.latest(name, [key])
        if earlier is None:
            return new
        return new.join(earlier.withColumnRenamed(count, "before"), key, "left").select(
            key, (F.col(count) + F.coalesce("before", F.lit(0))).alias(count))

    def run(self, stream: DataFrame, checkpoint: str, timeout_seconds: float | None = None) -> None:
        """Handle all messages that have come; call again with the same checkpoint to go on."""
        run_available(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self.process), timeout_seconds)
