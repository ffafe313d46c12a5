"""Prior contents of sink tables (database tables, key-value sets and hashes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A keyed table stored as parquet."""
    return spark.read.parquet(path)
