"""Word jobs over text lines: tokens, counts, running counts, first and repeat occurrences.

Token arrival order is ``(log_time, kafka_partition, kafka_offset, pos)``.
Running counts use the ordered scan, so the hottest word is split across tasks
like any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import token_array
from rillet.operators.scan import Chunking, running

TOKEN_KEY = ["kafka_partition", "kafka_offset", "pos"]


def token_order() -> list[Column]:
    return [F.col("log_time"), F.col("kafka_partition"), F.col("kafka_offset"), F.col("pos")]


def tokenize(messages: DataFrame, sep: str = " ", column: str = "value",
             keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the full split."""
    keep = list(keep if keep is not None else ["kafka_partition", "kafka_offset", "log_time"])
    return messages.select(*keep, F.posexplode(token_array(F.col(column), sep)).alias("pos", "word"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Tokens per distinct word (map-side combined before the shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Per token, the number of tokens of its word so far in token arrival order."""
    return running(tokens, ["word"], token_order(), "log_time", {"count": ("count", None)},
                   chunking=chunking)


def first_occurrences(tokens: DataFrame) -> DataFrame:
    """Per distinct word, the token that comes first in arrival order (an aggregation, no sort per word)."""
    first = F.min_by(F.struct(*[F.col(c) for c in ["log_time"] + TOKEN_KEY]),
                     F.struct(*token_order()))
    return (tokens.groupBy("word").agg(first.alias("f"))
            .select("word", "f.log_time", "f.kafka_partition", "f.kafka_offset", "f.pos"))


def with_first_flag(tokens: DataFrame) -> DataFrame:
    """Add ``is_first``: whether the token is its word's first occurrence.

    The join is on the full token key, which is unique, so the hot word is not a hot join key.
    """
    firsts = first_occurrences(tokens).select(*TOKEN_KEY, F.lit(True).alias("is_first"))
    return (tokens.join(firsts, on=TOKEN_KEY, how="left")
            .withColumn("is_first", F.coalesce(F.col("is_first"), F.lit(False))))


def repeat_occurrences(tokens: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Tokens whose word was already in the set when they arrived; every token then joins the set.

    The set starts as ``seen`` (column ``word``).  A token passes if its word is in
    ``seen`` or an earlier token carried it.
    """
    flagged = with_first_flag(tokens)
    if seen is None:
        return flagged.where(~F.col("is_first")).drop("is_first")
    known = seen.select("word").distinct().withColumn("__known", F.lit(True))
    marked = flagged.join(known, "word", "left")
    return marked.where(~F.col("is_first") | F.col("__known").isNotNull()).drop("is_first", "__known")


def final_word_set(tokens: DataFrame, seen: DataFrame) -> DataFrame:
    """The set after a run: the stored words plus every token's word."""
    return seen.select("word").unionByName(tokens.select("word")).distinct()


def line_running_count(messages: DataFrame, chunking: Chunking | None = None) -> DataFrame:
    """Per non-null line, the number of lines with exactly the same text so far in arrival order."""
    lines = messages.where(F.col("value").isNotNull())
    order = [F.col("log_time"), F.col("kafka_partition"), F.col("kafka_offset")]
    return running(lines, ["value"], order, "log_time", {"count": ("count", None)},
                   chunking=chunking)


def words_per_window(tokens: DataFrame, size: str = "60 seconds",
                     time_col: str = "log_time") -> DataFrame:
    """Tokens per (window, word) on the message time."""
    grouped = tokens.groupBy(F.window(time_col, size).alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "word", "count")


def new_words_per_window(tokens: DataFrame, size: str = "60 seconds") -> DataFrame:
    """Per window, the number of words that appear there for the first time ever."""
    firsts = first_occurrences(tokens)
    grouped = firsts.groupBy(F.window("log_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("new_words"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "new_words")


def trending_words(tokens: DataFrame, seconds: int = 3600, top: int = 10, parts: int = 64) -> DataFrame:
    """Per window of processing time, the words whose use rose most against the window before.

    Each count also goes, taken away, to the next window, so that one aggregation gives the rise.
    The first ``top`` words of each of ``parts`` shares of a window's words are ranked together,
    so no task sorts them all.
    """
    window = F.floor(F.unix_seconds("log_time") / seconds) * seconds
    counts = tokens.groupBy(window.alias("start"), "word").agg(F.count(F.lit(1)).alias("n"))
    entries = F.array(F.struct("start", F.col("n").alias("count"), F.col("n").alias("rise")),
                      F.struct((F.col("start") + seconds).alias("start"), F.lit(0).cast("long").alias("count"), (-F.col("n")).alias("rise")))
    rises = counts.select("word", F.inline(entries)).groupBy("start", "word").agg(
        F.sum("count").alias("count"), F.sum("rise").alias("rise")).where(F.col("rise") > 0)
    order = [F.desc("rise"), F.asc("word")]
    share = Window.partitionBy("start", F.pmod(F.xxhash64("word"), F.lit(parts))).orderBy(*order)
    first = rises.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("start").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select(F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + seconds).alias("window_end"),
                         "rank", "word", "count", "rise")
