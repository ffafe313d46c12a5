"""Stateless projections, filters and routing; identical on batch and streaming frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_with_one(df: DataFrame, key: str, out: str = "one") -> DataFrame:
    """``(key, 1)`` pairs, the input of a keyed sum."""
    return df.select(F.col(key), F.lit(1).cast("bigint").alias(out))


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def filter_length(df: DataFrame, column: str = "value", n: int = 2) -> DataFrame:
    """Rows whose text is longer than ``n`` characters (Unicode code points); nulls are dropped."""
    return df.where(F.col(column).isNotNull() & (F.length(F.col(column)) > n))


def filter_keyword(df: DataFrame, keyword: str, column: str = "value") -> DataFrame:
    """Rows whose text contains ``keyword`` as a literal, case-sensitive substring."""
    return df.where(F.col(column).isNotNull() & F.col(column).contains(F.lit(keyword)))


def filter_threshold(df: DataFrame, limit: float = 29.0, column: str = "temp") -> DataFrame:
    """Rows strictly above ``limit``."""
    return df.where(F.col(column) > F.lit(limit))


def filter_modulo(df: DataFrame, m: int = 2, r: int = 0, column: str = "ts") -> DataFrame:
    """Rows whose value modulo ``m`` (mathematical, never negative) equals ``r``."""
    return df.where(F.pmod(F.col(column), F.lit(m)) == F.lit(r))


def split_select(df: DataFrame, limit: float = 30.0, column: str = "temp",
                 tag: str = "tag") -> DataFrame:
    """Tag each row ``high`` when above ``limit`` and ``low`` otherwise (the limit itself is low)."""
    return df.withColumn(tag, F.when(F.col(column) > F.lit(limit), F.lit("high"))
                         .otherwise(F.lit("low")))


def select_tags(df: DataFrame, tags: list[str], tag: str = "tag") -> DataFrame:
    """The union of the named branches, read in one scan."""
    return df.where(F.col(tag).isin(list(tags)))


def connect_comap(high: DataFrame, low: DataFrame, key_cols: list[str] | None = None) -> DataFrame:
    """One stream of two shapes: high rows as ``(id, temp)``, low rows whole; ``ts`` is null for high.

    No matching between the branches takes place; ``key_cols`` are carried through as they are.
    """
    keys = list(key_cols or [])
    left = high.select(*keys, F.lit("high").alias("tag"), "id", "temp")
    right = low.select(*keys, F.lit("low").alias("tag"), "id", "ts", "temp")
    return left.unionByName(right, allowMissingColumns=True)
