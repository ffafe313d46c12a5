"""Laws that hold between jobs, whatever the data: parts add up to wholes."""

import pytest
from pyspark.sql import functions as F

from rillet.operators.words import final_word_set, repeat_occurrences, tokenize
from rillet.plans import sensors, words
from rillet.plans.common import word_messages
from rillet.sources.topic import distinct_messages, read_landed

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_readings_and_quarantine_cover_every_message(spark, data_dir):
    messages = distinct_messages(read_landed(spark, f"{data_dir}/sensor_messages.parquet"))
    good = sensors.parse_readings(spark, data_dir).select("kafka_partition", "kafka_offset")
    bad = sensors.reading_quarantine(spark, data_dir).select("kafka_partition", "kafka_offset")
    both = good.unionByName(bad)
    assert both.count() == messages.count() == both.distinct().count()


def test_quality_counts_add_up(spark, data_dir):
    for r in sensors.ingest_quality_per_partition(spark, data_dir).collect():
        assert r.landed - r.messages == r.repeats
        assert r.bad_null + r.bad_fields + r.bad_ts + r.bad_temp + r.good == r.messages
        assert r.late <= r.good


def test_high_plus_low_is_all(spark, data_dir):
    tagged = sensors.split_high_low(spark, data_dir)
    readings = sensors.parse_readings(spark, data_dir).count()
    assert tagged.where("tag = 'high'").count() + tagged.where("tag = 'low'").count() == readings


def test_window_counts_sum_to_readings(spark, data_dir):
    readings = sensors.parse_readings(spark, data_dir).count()
    assert sensors.tumble_count_10s(spark, data_dir).agg(F.sum("cnt")).first()[0] == readings
    assert sensors.session_count_5s(spark, data_dir).agg(F.sum("cnt")).first()[0] == readings
    assert sensors.slide_count_10s_5s(spark, data_dir).agg(F.sum("cnt")).first()[0] == 2 * readings


def test_counted_plus_late_is_all(spark, data_dir):
    classes = sensors.lateness_classes(spark, data_dir)
    late = sensors.late_rows_tumble(spark, data_dir)
    assert classes.where("class = 'too_late'").count() == late.count()
    counted = sensors.kafka_sensor_late_tumble_sum(spark, data_dir)
    on_or_allowed = classes.where("class <> 'too_late'").count()
    assert late.count() + on_or_allowed == sensors.parse_readings(spark, data_dir).count()
    assert counted.agg(F.sum("late_updates")).first()[0] == classes.where("class = 'late_allowed'").count()


def test_first_plus_repeat_is_all_tokens(spark, data_dir):
    tokens = tokenize(word_messages(spark, data_dir))
    firsts = words.first_occurrence_words(spark, data_dir).count()
    repeats = repeat_occurrences(tokens).count()
    assert firsts + repeats == tokens.count()
    assert firsts == words.word_count_batch(spark, data_dir).count()


def test_folded_changelogs_equal_final_aggregates(spark, data_dir):
    log = words.word_count_changelog(spark, data_dir)
    folded = log.groupBy("word").agg(F.sum(F.when(F.col("is_add"), F.col("count"))
                                           .otherwise(-F.col("count"))).alias("count"))
    final = words.word_count_batch(spark, data_dir)
    assert folded.exceptAll(final).count() == 0 and final.exceptAll(folded).count() == 0
    adds = sensors.sensor_group_max_changelog(spark, data_dir).where("is_add")
    last = adds.groupBy("id").agg(F.max("max_temp").alias("max_temp"))
    maxima = sensors.group_max_per_sensor(spark, data_dir)
    assert last.exceptAll(maxima).count() == 0 and maxima.exceptAll(last).count() == 0


def test_running_counts_end_at_totals(spark, data_dir):
    ends = words.running_word_count(spark, data_dir).groupBy("word").agg(F.max("count").alias("count"))
    final = words.word_count_batch(spark, data_dir)
    assert ends.exceptAll(final).count() == 0 and final.exceptAll(ends).count() == 0


def test_seen_set_is_written_back(spark, data_dir):
    import tempfile
    out = tempfile.mkdtemp(prefix="seen-") + "/set"
    words.repeat_words_set_filter(spark, data_dir, set_path=out)
    stored = spark.read.parquet(out)
    seen = spark.read.parquet(f"{data_dir}/seen_words.parquet").select("word")
    token_words = tokenize(word_messages(spark, data_dir)).select("word")
    expected = seen.unionByName(token_words).distinct()
    assert stored.count() == expected.count() and stored.exceptAll(expected).count() == 0


def test_word_set_filter_starts_from_the_set_of_the_last_run(spark, tiny_dir, tmp_path, monkeypatch):
    tokens, seen = words._tokens(spark, tiny_dir), spark.read.parquet(f"{tiny_dir}/seen_words.parquet")
    part = tokens.where("kafka_offset % 50 = 0")
    after = final_word_set(part, seen)
    for own, known in ((part, seen), (tokens, after), (tokens, final_word_set(tokens, after))):
        monkeypatch.setattr(words, "_tokens", lambda *_, own=own: own)
        found = words.repeat_words_set_filter(spark, tiny_dir, set_path=str(tmp_path / "set"))
        expected = repeat_occurrences(own, known).select(*words.TOKEN_KEY, "word")
        assert sorted(found.collect()) == sorted(expected.collect())
