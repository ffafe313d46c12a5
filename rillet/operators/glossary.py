"""A glossary of words in which spellings that differ in case or Unicode form are one entry."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A letter or number with all letters, marks and numbers directly after it.
WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"


def caseless(word: str) -> str:
    """A key that two words share if they are a compatibility caseless match as Unicode defines it."""
    once = unicodedata.normalize("NFKD", unicodedata.normalize("NFD", word).casefold())
    return unicodedata.normalize("NFKD", once.casefold())


def _caseless_all(words: pd.Series) -> pd.Series:
    return words.map(caseless)


def glossary(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per entry (word, count, spellings), named by its most frequent spelling, or the smallest of these.

    Spellings are counted first, so that Python sees each only once and a frequent word is
    small before any shuffle.
    """
    key = F.pandas_udf(_caseless_all, "string")
    found = lines.select(F.explode(F.regexp_extract_all(column, F.lit(WORD), F.lit(0))).alias("word"))
    spelled = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(key("word").alias("key")).agg(
        F.min(F.struct(-F.col("n"), "word"))["word"].alias("word"), F.sum("n").alias("count"), F.count(F.lit(1)).alias("spellings")).drop("key")
