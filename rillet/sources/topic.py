"""Topics as landed from a message queue.

A landed topic is a table ``(kafka_partition, kafka_offset, log_time, value)``:
one row per delivered message, where ``log_time`` is the broker's append time.
A message may land more than once; rows equal in ``(kafka_partition,
kafka_offset)`` are copies of one message.  Arrival order is
``(log_time, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

MESSAGE_KEY = ["kafka_partition", "kafka_offset"]
ARRIVAL = ["log_time", "kafka_partition", "kafka_offset"]


def arrival_order(extra: list[str] | None = None) -> list[Column]:
    """Sort columns for arrival order, optionally extended (e.g. by token position)."""
    return [F.col(c) for c in ARRIVAL + list(extra or [])]


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed topic with its fixed schema."""
    return spark.read.schema(LANDED_SCHEMA).parquet(path)


def read_landed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream read of a landed topic: new parquet files in ``folder`` are new messages."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def distinct_messages(landed: DataFrame) -> DataFrame:
    """One row per message: landed copies are counted once.

    A copy of a message repeats the whole row (same partition, offset, time and
    text), so a hash ``distinct`` over the row removes copies exactly, with a
    map-side combine before the shuffle.  ``dropDuplicates`` on the key would
    need a sort-based aggregate to carry the text along.
    """
    return landed.distinct()


def read_kafka_lines(spark: SparkSession, bootstrap_servers: str, topic: str,
                     starting_offsets: str = "earliest", stream: bool = True,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Messages of a Kafka topic as a landed-topic frame (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_to_landed(reader.load())


def kafka_to_landed(raw: DataFrame) -> DataFrame:
    """Map the Kafka source schema onto the landed-topic schema."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("value").cast("string").alias("value"),
    )


def decode_csv_values(messages: DataFrame, schema: str = "id string, ts bigint, temp double",
                      keep: list[str] | None = None) -> DataFrame:
    """Typed rows from CSV message values (for example a Kafka topic read with ``read_kafka_lines``).

    Fields are read with the fixed ``schema``; a value that does not fit gives nulls.
    """
    keep = list(keep if keep is not None else ["kafka_partition", "kafka_offset", "log_time"])
    parsed = F.from_csv(F.col("value"), schema, {"mode": "PERMISSIVE", "escape": '"'})
    return messages.select(*keep, parsed.alias("__row")).select(*keep, "__row.*")
