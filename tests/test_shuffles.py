"""How often ordered jobs send their readings over the network: copies are dropped where a scan needs the rows anyway."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators import scan, windows
from rillet.operators.words import tokenize
from rillet.plans import sensors, words
from rillet.plans.common import sensor_landed, word_landed

#: Shuffles of each job while no sensor is large enough to be split.
SHUFFLES = {
    sensors.proc_no_drop_alerts: 1,
    sensors.sensor_sessions_summary: 1,
    sensors.no_drop_alerts_event_time: 1,
    sensors.no_drop_alerts_watermark_anchor: 3,
    sensors.proc_session_count_5s: 1,
    sensors.over_event_time_count: 3,
    sensors.over_arrival_count_max: 1,
    sensors.session_count_5s: 1,
    sensors.row_tumble_count_5: 1,
    sensors.sensor_group_max_changelog: 1,
    sensors.jump_flags: 1,
    sensors.jump_alerts: 1,
    sensors.silent_sensors: 2,
    sensors.slide_sum_30s_5s: 1,
    sensors.hop_count_10s_2s: 1,
}


@pytest.mark.parametrize("job", SHUFFLES, ids=lambda j: j.__name__)
def test_readings_are_shuffled_no_more_than_needed(spark, tiny_dir, job):
    plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == SHUFFLES[job]


@pytest.mark.parametrize("job", [j for j in SHUFFLES if j not in (sensors.slide_sum_30s_5s, sensors.hop_count_10s_2s)], ids=lambda j: j.__name__)
def test_readings_of_a_large_table_go_to_more_tasks(spark, tiny_dir, monkeypatch, job):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    tasks = -(-sensors.sensor_landed(spark, tiny_dir).count() // 100)
    plan = job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"Exchange hashpartitioning\(id#.*, {tasks}\), REPARTITION_BY_NUM", plan)


SPLIT = [*SHUFFLES, sensors.kafka_sensor_count_warnings, words.word_count_changelog, words.running_word_count]


@pytest.mark.parametrize("job", [j for j in SPLIT if j not in (sensors.slide_sum_30s_5s, sensors.hop_count_10s_2s)], ids=lambda j: j.__name__)
def test_messages_are_decoded_once_if_their_sensors_or_words_are_split(spark, tiny_dir, monkeypatch, job):
    """All steps of the scans over many chunks share one shuffle, so they have one scan of the topic between them."""
    monkeypatch.setattr(scan, "DEFAULT_TARGET_ROWS", 40)
    plans = []
    if job is sensors.kafka_sensor_count_warnings:  # returns what it has written, so its plan is that of the rows to write
        found = sensors.detectors.count_with_warnings
        monkeypatch.setattr(sensors.detectors, "count_with_warnings", lambda *a, **b: plans.append(found(*a, **b)) or plans[0])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else plans show shared shuffles only after they have run
    try:
        plans.append(job(spark, tiny_dir))
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") - (job is sensors.silent_sensors) == 1


def test_words_of_a_large_table_go_to_more_tasks(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    plan = words.word_count_changelog(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    tokens = tokenize(word_landed(spark, tiny_dir)).count()
    assert re.search(rf"Exchange hashpartitioning\(word#.*, {-(-tokens // 100)}\), REPARTITION_BY_NUM", plan)


def test_dealt_rows_are_not_merged_into_few_tasks(spark):
    rows = spark.range(1000).select((F.col("id") % 50).alias("key"), F.timestamp_seconds("id").alias("at"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt, _ = scan.deal(rows, ["key"], scan.Chunking())
    assert dealt.rdd.getNumPartitions() == parts
    assert windows.deal_by_hour(rows, "key", "at", "10 seconds", copies=True).rdd.getNumPartitions() == parts


def test_sliding_windows_of_any_slide_are_those_of_spark(spark):
    rows = spark.range(400).select((F.col("id") % 3).alias("key"), F.timestamp_millis(F.col("id") * 137_731 - 9_000_000).alias("at"))
    for size, slide in (("10 seconds", "4 seconds"), ("30 seconds", "5 seconds"), ("5 seconds", "5 seconds")):
        expected = rows.groupBy("key", F.window("at", size, slide).alias("w")).count().select("key", "w.start", "w.end", "count")
        assert sorted(windows.slide_count(rows, "at", size, slide, key="key").collect()) == sorted(expected.collect())


def steps(plan):
    """What a plan does itself, without what lies below rows that are held."""
    below = plan.children()
    return [plan.simpleString(100), *[step for i in range(below.size()) for step in steps(below.apply(i))]]
