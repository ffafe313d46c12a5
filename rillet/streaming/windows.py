"""Group windows on a stream, kept current in a keyed table.

The batch window functions of ``rillet.operators.windows`` work on streaming
frames unchanged.  In update mode each micro-batch emits the windows whose
aggregate changed; upserting them by ``(key, window_start)`` leaves the final
value of every window, including windows that are still open when the input
ends (append mode would hold those back until the watermark passes them).

Window state is evicted by a watermark on the window's own time column.  A stream
has one watermark, so to bound the state, decode first and set the watermark on
``rt``, then deduplicate within it (copies share ``rt``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.sinks.keyed import KeyedTable
from rillet.streaming.runner import run_available


def keep_windows_current(spark: SparkSession, windows: DataFrame, path: str, checkpoint: str,
                         keys: list[str] | None = None, timeout_seconds: float | None = None) -> DataFrame:
    """Run a streaming window aggregation in update mode into a keyed table and return its content."""
    table = KeyedTable(spark, path, keys or ["id", "window_start"])
    writer = (windows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: table.upsert(df, bid)))
    run_available(writer, timeout_seconds)
    return table.current()
