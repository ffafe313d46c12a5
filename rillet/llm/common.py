"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.session import shared_dir

#: ASCII white space as a Java character class, and the words between it.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def saved(frame: DataFrame) -> DataFrame:
    """The frame's rows, computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def n_words(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
