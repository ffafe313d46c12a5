"""File sources, table declarations and SQL over live frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.watermarks import with_event_time

READING_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temp", T.DoubleType()),
])


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """All lines of all files under ``path`` as a batch frame with one ``value`` column."""
    return spark.read.text(path)


def read_text_bounded(spark: SparkSession, path: str) -> DataFrame:
    """The same lines as a stream that ends; run it with ``trigger(availableNow=True)``."""
    return spark.readStream.text(path)


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files that keep arriving in a folder, as a stream with one ``value`` column.

    Only a line feed ends a line; one carriage return right before it belongs to the line's end.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path).select(F.regexp_replace("value", r"\r\z", "").alias("value"))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = READING_SCHEMA,
                   stream: bool = False, mode: str = "FAILFAST") -> DataFrame:
    """Headerless CSV with a fixed schema, never inferred."""
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).option("header", "false").option("mode", mode).csv(path)


def define_table(spark: SparkSession, name: str, source: DataFrame,
                 computed: dict[str, object] | None = None,
                 event_time: str | None = None, delay: str | None = None) -> DataFrame:
    """Declare a named source with computed columns and an optional event-time watermark.

    ``computed`` maps new column names to Column expressions or SQL text.  When
    ``event_time`` names a bigint seconds column, ``rt`` is derived from it; on a
    stream ``delay`` becomes the watermark delay.
    """
    frame = source
    for column, expr in (computed or {}).items():
        frame = frame.withColumn(column, F.expr(expr) if isinstance(expr, str) else expr)
    if event_time:
        frame = with_event_time(frame, event_time, "rt")
        if delay and frame.isStreaming:
            frame = frame.withWatermark("rt", delay)
    frame.createOrReplaceTempView(name)
    return frame


def query_stream(spark: SparkSession, frame: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``frame`` (batch or streaming) as view ``name`` and run caller-written SQL over it."""
    frame.createOrReplaceTempView(name)
    return spark.sql(sql)
