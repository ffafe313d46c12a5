"""Writers: labelled append files, keyed upsert tables, JDBC, Kafka, key-value hashes, search indexes.

Every writer is idempotent per micro-batch: a batch that is replayed after a
failure rewrites the same output instead of adding to it.
"""

from rillet.sinks.keyed import KeyedTable
from rillet.sinks.append import write_append
from rillet.sinks.kafka import encode_csv, write_kafka_csv, write_kafka_lines
from rillet.sinks.jdbc import JdbcUpsert
from rillet.sinks.hash import latest_per_key, HashWriter
from rillet.sinks.search import search_documents, SearchIndexWriter

__all__ = ["KeyedTable", "write_append", "encode_csv", "write_kafka_csv", "write_kafka_lines",
           "JdbcUpsert", "latest_per_key", "HashWriter", "search_documents", "SearchIndexWriter"]
