"""Jobs over the text topic: tokens, counts, running counts, dedup filters, per-minute windows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rillet.operators import changelog, sketches, transforms, words
from rillet.operators.glossary import glossary
from rillet.operators.scan import deal, plan_chunking
from rillet.plans.common import table_path, word_landed, word_messages
from rillet.session import new_run_dir
from rillet.sources.tables import read_table

TOKEN_KEY = ["kafka_partition", "kafka_offset", "pos"]


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.tokenize(word_messages(spark, data_dir))


def _counted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with the running count of their word; copies of lines are dropped token by token as these are dealt."""
    tokens = words.tokenize(word_landed(spark, data_dir))
    return words.running_word_count(*deal(tokens, ["word"], plan_chunking(tokens, ["word"], "log_time")))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens with their 0-based position, as every word job sees them."""
    return _tokens(spark, data_dir).select(*TOKEN_KEY, "word")


def word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per distinct word over all text lines."""
    return words.word_count(_tokens(spark, data_dir))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, in arrival order, how many tokens of its word arrived so far."""
    rows = _counted_tokens(spark, data_dir)
    return rows.select(*TOKEN_KEY, "word", "count")


def word_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running word count as withdraw/add changelog rows."""
    counted = _counted_tokens(spark, data_dir)
    rows = changelog.running_count_changelog(counted, "count", keep=TOKEN_KEY, key="word")
    return rows.select(*TOKEN_KEY, "is_add", "word", "count")


def first_occurrence_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct word's first token in arrival order."""
    return words.first_occurrences(_tokens(spark, data_dir)).select("word", *TOKEN_KEY)


def _stored_words(spark: SparkSession, path: str) -> DataFrame | None:
    """The word set that earlier runs left in a folder, if there is one."""
    try:
        return read_table(spark, path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def repeat_words_set_filter(spark: SparkSession, data_dir: str, set_path: str | None = None) -> DataFrame:
    """Tokens whose word was already in the stored set (seeded from seen_words) when they arrived.

    The set is kept in ``set_path`` (a new folder under the shared folder by default).  A run
    starts from what earlier runs left there, or from seen_words, and adds its new words.
    """
    path = set_path or f"{new_run_dir(spark, 'seen-words')}/seen_words"
    stored = _stored_words(spark, path)
    seen = read_table(spark, table_path(data_dir, "seen_words")) if stored is None else stored
    tokens = _tokens(spark, data_dir)
    after = words.final_word_set(tokens, seen)
    added = after if stored is None else after.join(stored, "word", "left_anti")
    added.write.mode("append").parquet(path)
    return words.repeat_occurrences(tokens, seen).select(*TOKEN_KEY, "word")


def filter_length_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines longer than 2 characters (Unicode code points)."""
    rows = transforms.filter_length(word_messages(spark, data_dir), "value", 2)
    return rows.select("kafka_partition", "kafka_offset", "value")


def filter_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines containing the keyword 'lo' (literal, case-sensitive)."""
    rows = transforms.filter_keyword(word_messages(spark, data_dir), "lo", "value")
    return rows.select("kafka_partition", "kafka_offset", "value")


def line_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, how many lines with exactly the same text arrived so far."""
    rows = words.line_running_count(word_messages(spark, data_dir))
    return rows.select("kafka_partition", "kafka_offset", "value", "count")


def word_count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per word in one-minute processing-time windows."""
    return words.words_per_window(_tokens(spark, data_dir), "60 seconds")


def new_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute window, how many words appear there for the first time ever."""
    return words.new_words_per_window(_tokens(spark, data_dir), "60 seconds")


def approx_distinct_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute processing-time window: exact tokens and an HLL estimate of distinct words."""
    return sketches.approx_distinct_per_window(_tokens(spark, data_dir), "log_time", "word",
                                               "60 seconds", "exact_tokens", "distinct_est")


def heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that make up at least 0.1% of all tokens, with their counts."""
    return sketches.heavy_hitters(_tokens(spark, data_dir), 0.001)


def trending_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour of processing time, the ten words whose use rose most against the hour before."""
    return words.trending_words(_tokens(spark, data_dir))


def word_glossary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the text topic with their counts, where spellings in another case or Unicode form are one word."""
    return glossary(word_messages(spark, data_dir))
