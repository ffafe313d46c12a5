"""Typed readings and a quarantine of bad messages from a landed sensor topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.readings import bad_reason, message_fields, parse_temp, parse_ts
from rillet.operators.scan import CHUNK
from rillet.sources.topic import ARRIVAL, distinct_messages

READING_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "id", "ts", "temp"]
QUARANTINE_COLUMNS = ["kafka_partition", "kafka_offset", "log_time", "value", "reason"]


def decode_messages(messages: DataFrame, with_temp: bool = True) -> DataFrame:
    """Add ``id``, ``ts``, ``temp``, ``temp_text`` and ``reason`` (null when good) to each message."""
    fields = message_fields(F.col("value"))
    decoded = (messages
               .withColumn("__f", fields)
               .withColumn("id", F.get(F.col("__f"), 0))
               .withColumn("ts", parse_ts(F.get(F.col("__f"), 1)))
               .withColumn("temp_text", F.get(F.col("__f"), 2)))
    temp = parse_temp(F.col("temp_text")) if with_temp else None
    if with_temp:
        decoded = decoded.withColumn("temp", temp)
    return decoded.withColumn(
        "reason", bad_reason(F.col("value"), F.col("__f"), F.col("ts"),
                             F.col("temp") if with_temp else None)).drop("__f")


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    Written as a generator of zero or one row rather than a ``Filter``: the
    optimizer pushes a Filter below the decoding projection and substitutes the
    split of the message into every reference, which re-splits each message many
    times; a generator evaluates the decoded columns once.  Columns that come from the
    source as they are stay outside the generator, so that later filters on them reach the scan.
    So does the chunk of dealt rows, which then needn't be dealt again.
    """
    plain = [c for c in columns if c in (*ARRIVAL, CHUNK)]
    row = F.struct(*[F.col(c) for c in columns if c not in plain])
    row_type = df.select(row.alias("r")).schema["r"].dataType.simpleString()
    rows = F.when(condition, F.array(row)).otherwise(F.array().cast(f"array<{row_type}>"))
    return df.select(*plain, F.inline(rows)).select(*columns)


def parse_readings(landed: DataFrame, dedup: bool = True, keep_text: bool = False) -> DataFrame:
    """One typed reading ``(id, ts, temp)`` per good message; bad messages are skipped.

    Copies of a landed message are counted once.  Messages with equal text under
    different offsets are separate readings.
    """
    messages = distinct_messages(landed) if dedup else landed
    cols = READING_COLUMNS + (["temp_text"] if keep_text else [])
    return keep_rows(decode_messages(messages), F.col("reason").isNull(), cols)


def rough_readings(landed: DataFrame) -> DataFrame:
    """Id and event time of all landed messages, good or bad, without the cost of checking them: enough to size a scan."""
    ts = F.substring_index(F.substring_index("value", ",", 2), ",", -1).try_cast("bigint")
    return landed.select(*ARRIVAL, F.substring_index("value", ",", 1).alias("id"), ts.alias("ts"))


def reading_quarantine(landed: DataFrame, dedup: bool = True) -> DataFrame:
    """Every bad message once, unchanged, with the first check it failed."""
    messages = distinct_messages(landed) if dedup else landed
    return keep_rows(decode_messages(messages), F.col("reason").isNotNull(), QUARANTINE_COLUMNS)


def split_good_bad(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings and quarantine rows from one decoding of the messages."""
    decoded = decode_messages(distinct_messages(landed))
    good = keep_rows(decoded, F.col("reason").isNull(), READING_COLUMNS)
    bad = keep_rows(decoded, F.col("reason").isNotNull(), QUARANTINE_COLUMNS)
    return good, bad


def parse_id_ts(landed: DataFrame) -> DataFrame:
    """Messages whose id and event time are good, whatever their temperature."""
    decoded = decode_messages(distinct_messages(landed), with_temp=False)
    return keep_rows(decoded, F.col("reason").isNull(),
                     ["kafka_partition", "kafka_offset", "log_time", "id", "ts"])
