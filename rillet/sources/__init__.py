"""Readers: landed message-queue topics, Kafka, text and CSV files, prior sink tables."""

from rillet.sources.topic import (
    LANDED_SCHEMA, read_landed, read_landed_stream, distinct_messages, arrival_order,
    read_kafka_lines, kafka_to_landed, decode_csv_values,
)
from rillet.sources.files import (
    read_text, read_text_bounded, read_line_stream, read_csv_table, define_table, query_stream,
)
from rillet.sources.tables import read_table

__all__ = [
    "LANDED_SCHEMA", "read_landed", "read_landed_stream", "distinct_messages", "arrival_order",
    "read_kafka_lines", "kafka_to_landed", "decode_csv_values",
    "read_text", "read_text_bounded", "read_line_stream", "read_csv_table", "define_table",
    "query_stream", "read_table",
]
