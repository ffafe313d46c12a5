"""Labelled append output: each row once, never changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_label(df: DataFrame, label: str, column: str = "label") -> DataFrame:
    return df.withColumn(column, F.lit(label))


def write_append(df: DataFrame, path: str, label: str, checkpoint: str | None = None,
                 column: str = "label"):
    """Append ``df`` with a constant label to parquet at ``path``.

    A batch frame is appended once; a streaming frame starts an append-mode query
    (which needs ``checkpoint``) and is returned.
    """
    labelled = with_label(df, label, column)
    if labelled.isStreaming:
        return (labelled.writeStream.outputMode("append").format("parquet")
                .option("checkpointLocation", checkpoint).start(path))
    labelled.write.mode("append").parquet(path)
    return None
