"""Retract changelogs: an aggregate's changes as withdraw / add rows with an ``is_add`` flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Chunking, running


def additions(df: DataFrame) -> DataFrame:
    """The changelog of an append-only input: every row is an addition."""
    return df.select(F.lit(True).alias("is_add"), *df.columns)


def _explode_changes(df: DataFrame, changes: Column, keep: list[str], value_name: str) -> DataFrame:
    exploded = df.select(*keep, F.inline(changes))
    return exploded.withColumnRenamed("__v", value_name)


def running_max_changelog(df: DataFrame, order: list[Column], time_col: str,
                          key: str = "id", value: str = "temp", out: str = "max_temp",
                          keep: list[str] | None = None,
                          chunking: Chunking | None = None) -> DataFrame:
    """Changes of the running maximum per key.

    A key's first row adds its value; a row that raises the maximum from ``m`` to
    ``m2`` withdraws ``m`` then adds ``m2``; a row that leaves it unchanged emits nothing.
    Rows carry ``__step`` (0 withdraw, 1 add) to keep the pair ordered.
    """
    keep = list(keep or [])
    scanned = running(df, [key], order, time_col, {"__before": ("max_before", value)},
                      chunking=chunking)
    prev, cur = F.col("__before"), F.col(value)
    add = F.struct(F.lit(1).alias("__step"), F.lit(True).alias("is_add"), cur.alias("__v"))
    withdraw = F.struct(F.lit(0).alias("__step"), F.lit(False).alias("is_add"), prev.alias("__v"))
    changes = (F.when(prev.isNull(), F.array(add))
               .when(cur > prev, F.array(withdraw, add))
               .otherwise(F.array().cast("array<struct<__step:int,is_add:boolean,__v:double>>")))
    out_df = _explode_changes(scanned, changes, keep + [key], out)
    return out_df.select(*keep, "is_add", key, out, "__step")


def running_count_changelog(df: DataFrame, count_col: str = "count",
                            keep: list[str] | None = None, key: str = "word") -> DataFrame:
    """Changes of a running count: count 1 adds; count c withdraws c - 1 then adds c."""
    keep = list(keep or [])
    c = F.col(count_col)
    add = F.struct(F.lit(1).alias("__step"), F.lit(True).alias("is_add"), c.alias("__v"))
    withdraw = F.struct(F.lit(0).alias("__step"), F.lit(False).alias("is_add"),
                        (c - 1).alias("__v"))
    changes = F.when(c == 1, F.array(add)).otherwise(F.array(withdraw, add))
    out_df = _explode_changes(df, changes, keep + [key], count_col)
    return out_df.select(*keep, "is_add", key, count_col, "__step")
