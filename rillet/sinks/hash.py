"""Key-value hashes (for example a Redis hash): the latest value per field, last arrival wins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value: str, order: list[str],
                   field: str = "field", out: str = "value") -> DataFrame:
    """Per key, the value and the ``order`` columns of its last row in that order (map-side combined)."""
    last = F.max_by(F.struct(F.col(value).alias(out), *order), F.struct(*order)).alias("last")
    return df.groupBy(F.col(key).alias(field)).agg(last).select(field, "last.*")


class HashWriter:
    """Writes ``(field, value)`` rows into the hash ``name`` from each partition.

    ``client_factory`` builds a client on the executor with an ``hset(name, mapping)``
    method (the interface of common Redis clients); rows are sent in pipelined chunks.
    """

    def __init__(self, name: str, client_factory: Callable[[], object], chunk: int = 1000):
        self.name = name
        self.client_factory = client_factory
        self.chunk = chunk

    def write(self, rows: DataFrame, epoch: int | None = None) -> None:
        name, factory, chunk = self.name, self.client_factory, self.chunk

        def send(partition):
            client = factory()
            batch = {}
            for row in partition:
                batch[row["field"]] = row["value"]
                if len(batch) >= chunk:
                    client.hset(name, mapping=batch)
                    batch = {}
            if batch:
                client.hset(name, mapping=batch)

        rows.select("field", "value").foreachPartition(send)
