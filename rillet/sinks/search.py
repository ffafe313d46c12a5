"""Search-index documents: one per key, with an id derived from the key so writes upsert."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_documents(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """``doc_id`` (SHA-256 of the key: equal keys, equal ids) beside the body fields."""
    return df.select(F.sha2(F.col(key).cast("string"), 256).alias("doc_id"), *fields)


class SearchIndexWriter:
    """Bulk-indexes documents from each partition.

    ``client_factory`` builds a client on the executor with a ``bulk(actions)`` method
    taking ``(doc_id, json_body)`` pairs; indexing under a fixed id replaces the document.
    """

    def __init__(self, index: str, client_factory: Callable[[], object], bulk_size: int = 500):
        self.index = index
        self.client_factory = client_factory
        self.bulk_size = bulk_size

    def write(self, docs: DataFrame, epoch: int | None = None) -> None:
        index, factory, size = self.index, self.client_factory, self.bulk_size
        body_cols = [c for c in docs.columns if c != "doc_id"]
        encoded = docs.select("doc_id", F.to_json(F.struct(*body_cols)).alias("body"))

        def send(partition):
            client = factory()
            actions = []
            for row in partition:
                actions.append((row["doc_id"], row["body"]))
                if len(actions) >= size:
                    client.bulk(index, actions)
                    actions = []
            if actions:
                client.bulk(index, actions)

        encoded.foreachPartition(send)
