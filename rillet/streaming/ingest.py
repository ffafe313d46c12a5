"""Exactly-once ingest of a sensor topic into a readings table and a quarantine table, in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.parsing import QUARANTINE_COLUMNS, READING_COLUMNS, decode_messages, keep_rows
from rillet.sources.topic import MESSAGE_KEY
from rillet.streaming.batches import StreamJob


def dedup_messages(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a message, however late they come.

    For queries that Spark runs without a batch function; its state keeps every message's key.
    """
    return stream.dropDuplicates(MESSAGE_KEY)


class IngestJob(StreamJob):
    """Good messages as readings, bad ones in quarantine."""

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        decoded = decode_messages(messages)
        return {"readings": keep_rows(decoded, F.col("reason").isNull(), READING_COLUMNS),
                "quarantine": keep_rows(decoded, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)}

    def readings(self) -> DataFrame:
        return self.tables.rows("readings").drop("batch")

    def quarantine(self) -> DataFrame:
        return self.tables.rows("quarantine").drop("batch")
