"""Ordered jobs with tiny chunks: the hot sensor and the hot word are split over many chunks,
and the results must still equal the reference SQL."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators import scan
from rillet.operators.detectors import no_drop_alerts_seconds
from rillet.plans import reference_sql as sql
from rillet.plans import sensors, words
from tests.compare import diff

JOBS = {
    "over_arrival_count_max": sensors.over_arrival_count_max,
    "rolling_max_temp": sensors.rolling_max_temp,
    "watermark_per_reading": sensors.watermark_per_reading,
    "over_event_time_count": sensors.over_event_time_count,
    "jump_alerts": sensors.jump_alerts,
    "session_count_5s": sensors.session_count_5s,
    "row_tumble_count_5": sensors.row_tumble_count_5,
    "sensor_group_max_changelog": sensors.sensor_group_max_changelog,
    "no_drop_alerts_event_time": sensors.no_drop_alerts_event_time,
    "no_drop_alerts_watermark_anchor": sensors.no_drop_alerts_watermark_anchor,
    "proc_no_drop_alerts": sensors.proc_no_drop_alerts,
    "kafka_sensor_count_warnings": sensors.kafka_sensor_count_warnings,
    "running_word_count": words.running_word_count,
    "line_running_count": words.line_running_count,
    "curated_readings": sensors.curated_readings,
    "sensor_hourly_mean_temp": sensors.sensor_hourly_mean_temp,
    "silent_sensors": sensors.silent_sensors,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_tiny_chunks_match_reference(spark, data_root, monkeypatch, name):
    monkeypatch.setattr(scan, "DEFAULT_TARGET_ROWS", 40)
    data_dir = f"{data_root}/sf0.001"
    assert diff(JOBS[name](spark, data_dir), getattr(sql, name.upper()), data_dir) is None


def test_only_hot_keys_are_cut_and_at_their_own_times(spark):
    rows = [("hot", 1_000_000 + i // 2) for i in range(200)] + [("hot", 0)] + [("cold", i) for i in range(20)]
    df = spark.createDataFrame(rows, "id string, ts long")
    cut = scan.plan_chunking(df, ["id"], "ts", target_rows=40).cut(df, "chunk")
    sizes = {(r.id, r.chunk): r["count"] for r in cut.groupBy("id", "chunk").count().collect()}
    assert sizes.pop(("cold", None)) == 20
    assert sum(sizes.values()) == 201 and len(sizes) >= 5 and max(sizes.values()) <= 42


def test_a_stray_time_leaves_chunks_of_a_scan_without_keys_even(spark):
    rows = [(1_000_000 + i,) for i in range(2000)] + [(0,), (10**11,), (None,)]
    df = spark.createDataFrame(rows, "ts long")
    sizes = {r.chunk: r["count"] for r in scan.plan_chunking(df, [], "ts", min_chunks=20).cut(df, "chunk").groupBy("chunk").count().collect()}
    assert sizes.pop(-1) == 1
    assert sum(sizes.values()) == 2002 and sorted(sizes) == list(range(20)) and max(sizes.values()) <= 105


def test_no_drop_alerts_of_long_rises_match_a_plain_loop(spark):
    chance = random.Random(5)
    ts, temp, deadline, rows, expected = 0, 0, None, [], []
    for i in range(600):
        ts += chance.choice([0, 1, 2, 3, 14])
        step = 1 if i == 0 else chance.choice([0, 1, 1, 1, 1, 1, 1, -1] if i > 300 else [1])
        temp += step
        rows.append(("s", ts, float(temp), i))
        if deadline is not None and ts > deadline:
            expected.append((deadline - 10, deadline))
            deadline = None
        if step > 0 and deadline is None:
            deadline = ts + 10
        elif step < 0:
            deadline = None
    if deadline is not None:
        expected.append((deadline - 10, deadline))
    df = spark.createDataFrame(rows, "id string, ts long, temp double, place int")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        found = no_drop_alerts_seconds(df, [F.col("ts"), F.col("place")], "ts").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.armed_at, r.deadline) for r in found) == expected


def test_tasks_of_a_scan_grow_with_the_table(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    landed = sensors.sensor_landed(spark, tiny_dir).count()
    tasks = -(-landed // 100)
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for target in (40, 10**9):
        monkeypatch.setattr(scan, "DEFAULT_TARGET_ROWS", target)
        for job in (sensors.jump_flags, sensors.sensor_sessions_summary, sensors.over_event_time_count):
            plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
            assert f", {tasks}" in plan, job.__name__
            assert diff(job(spark, tiny_dir), getattr(sql, job.__name__.upper()), tiny_dir) is None
