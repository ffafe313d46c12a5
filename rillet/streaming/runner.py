"""Running a streaming query over everything available."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.session import parallelism


def stream_partitions(spark: SparkSession) -> int:
    """Shuffle and state partitions for a new streaming query.

    Adaptive execution is off in streaming and the state partition count is fixed
    at the first start, so a user's explicit setting is kept, and otherwise two
    partitions per available core are used.
    """
    configured = spark.conf.getAll.get("spark.sql.shuffle.partitions")
    if configured is not None:
        return int(configured)
    return max(2 * parallelism(spark), 2)


def run_available(writer, timeout_seconds: float | None = None) -> StreamingQuery:
    """Start ``writer`` with ``availableNow`` (process what is there, then stop) and wait for it.

    The query copies the session's settings when it starts, so the partition count
    is set only around ``start()``.  A restart from an existing checkpoint keeps the
    state partition count recorded there.
    """
    spark = SparkSession.active()
    previous = spark.conf.getAll.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(stream_partitions(spark)))
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.shuffle.partitions")
        else:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
    if query.exception() is not None:
        raise query.exception()
    return query
