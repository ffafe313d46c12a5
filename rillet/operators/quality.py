"""Ingest quality of a landed sensor topic, per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.parsing import READING_COLUMNS, decode_messages, keep_rows
from rillet.operators.watermarks import with_watermark_column
from rillet.sources.topic import arrival_order, distinct_messages


def ingest_quality(landed: DataFrame, late_seconds: float = 2.0) -> DataFrame:
    """Per partition: landed rows, messages, repeats, bad messages by reason, good readings,
    and late readings (event time at least ``late_seconds`` below the largest earlier event time).

    Good readings get their lateness flag from the watermark scan; bad messages are
    appended with a null flag, and one aggregation per partition counts everything.
    """
    landed_counts = landed.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("landed"))
    decoded = decode_messages(distinct_messages(landed))
    good = keep_rows(decoded, F.col("reason").isNull(), READING_COLUMNS)
    flagged = with_watermark_column(good, arrival_order(), "log_time", delay_seconds=late_seconds,
                                    keep_seconds="wm_s").select(
        "kafka_partition", F.lit(None).cast("string").alias("reason"),
        F.coalesce(F.col("ts") <= F.col("wm_s"), F.lit(False)).alias("late"))
    bad = keep_rows(decoded, F.col("reason").isNotNull(), ["kafka_partition", "reason"]).select(
        "kafka_partition", "reason", F.lit(None).cast("boolean").alias("late"))
    per_reason = flagged.unionByName(bad).groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(f"bad_{r}")
          for r in ("null", "fields", "ts", "temp")],
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
        F.count(F.when(F.col("late"), 1)).alias("late"))
    joined = landed_counts.join(per_reason, "kafka_partition", "left")
    return joined.select(
        "kafka_partition", "landed", "messages",
        (F.col("landed") - F.col("messages")).alias("repeats"),
        "bad_null", "bad_fields", "bad_ts", "bad_temp", "good", "late")
