"""Messages to a topic: CSV encoding and Kafka writers.

Without a broker, a stream of messages can be kept as a topic folder with
Spark's parquet file sink, which commits each micro-batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# CSV writing options that keep every character of a field (no trimming) and quote only when needed;
# a quote inside a field is doubled, as other CSV readers expect.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def encode_csv(columns: list[str]) -> Column:
    """The columns as one line of CSV text; reading it back with the same schema gives the values."""
    return F.to_csv(F.struct(*[F.col(c) for c in columns]), CSV_OPTIONS)


def write_kafka_lines(df: DataFrame, bootstrap_servers: str, topic: str,
                      checkpoint: str | None = None, value: str = "value"):
    """String values to Kafka with no key, waiting for all replicas (at-least-once).

    Needs the Kafka connector on the classpath; a streaming frame returns the started query.
    """
    out = df.select(F.col(value).cast("string").alias("value"))
    writer = (out.writeStream.option("checkpointLocation", checkpoint) if out.isStreaming
              else out.write)
    writer = (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("kafka.acks", "all"))
    return writer.start() if out.isStreaming else writer.save()


def write_kafka_csv(df: DataFrame, bootstrap_servers: str, topic: str,
                    columns: list[str] | None = None, checkpoint: str | None = None):
    """Rows relayed to a Kafka topic as CSV text values (``id,ts,temp`` by default)."""
    encoded = df.select(encode_csv(columns or ["id", "ts", "temp"]).alias("value"))
    return write_kafka_lines(encoded, bootstrap_servers, topic, checkpoint)
