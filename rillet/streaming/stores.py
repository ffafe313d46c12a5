"""Stores that one pass over the sensor topic keeps current together.

The stores are a database table with each sensor's number of readings, a key-value hash with
its latest temperature, and a quarantine of bad messages.  A batch's changes to all of them
are committed at once.  Writers to a real database and a real key-value store can be given:
they get absolute values before the commit, so that a batch that stopped between two stores
writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.parsing import QUARANTINE_COLUMNS, READING_COLUMNS, decode_messages, keep_rows
from rillet.sinks.hash import HashWriter, latest_per_key
from rillet.sinks.jdbc import JdbcUpsert
from rillet.sources.topic import ARRIVAL
from rillet.streaming.batches import StreamJob

#: Characters that the key column of the count table holds.
KEY_LENGTH = 20


class SensorStores(StreamJob):
    """Counts and latest temperatures by sensor, and bad messages, from a stream of landed messages."""

    keyed = {"counts": ["id"], "latest": ["field"]}

    def __init__(self, spark: SparkSession, folder: str, database: JdbcUpsert | None = None, hashes: HashWriter | None = None):
        super().__init__(spark, folder)
        self.database, self.hashes = database, hashes

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        decoded = self.keep(decode_messages(messages))
        good = keep_rows(decoded, F.col("reason").isNull(), [*READING_COLUMNS, "temp_text"])
        latest, earlier = latest_per_key(good, "id", "temp_text", ARRIVAL), self.tables.latest("latest", ["field"])
        if earlier is not None:  # a partition that lags must not bring back an older temperature
            touched = earlier.join(latest.select("field"), "field", "left_semi")
            latest = latest_per_key(latest.unionByName(touched), "field", "value", ARRIVAL)
        return {"counts": self.keep(self.added_up("counts", "id", "ct", good)), "latest": self.keep(latest),
                "quarantine": keep_rows(decoded, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)}

    def deliver(self, tables: dict[str, DataFrame], batch: int) -> None:
        if self.database:
            self.database.write(tables["counts"].where(F.length("id") <= KEY_LENGTH), batch)
        if self.hashes:
            self.hashes.write(tables["latest"], batch)

    def counts(self, prior: DataFrame) -> DataFrame:
        """The count table (id, ct): sensors of the topic, and ``prior`` rows of the others."""
        counts = self.tables.latest("counts", ["id"]).where(F.length("id") <= KEY_LENGTH)
        return counts.unionByName(prior.select("id", "ct").join(counts, "id", "left_anti"))

    def too_long(self) -> DataFrame:
        """Sensors whose id the count table can't hold, with their counts."""
        return self.tables.latest("counts", ["id"]).where(F.length("id") > KEY_LENGTH)

    def temperatures(self, prior: DataFrame) -> DataFrame:
        """The hash (field, value): latest temperature texts, and ``prior`` fields of the other sensors."""
        latest = self.tables.latest("latest", ["field"]).select("field", "value")
        return latest.unionByName(prior.select("field", "value").join(latest, "field", "left_anti"))

    def quarantine(self) -> DataFrame:
        """Every bad message with the first check it failed."""
        return self.tables.rows("quarantine").drop("batch")
