"""Streaming behaviour: input arriving in several files, restarts, replayed batches, round trips."""

import csv
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.operators.parsing import decode_messages, parse_readings, reading_quarantine
from rillet.operators.words import running_word_count, tokenize
from rillet.sinks.kafka import encode_csv
from rillet.sources.topic import distinct_messages, read_landed, read_landed_stream
from rillet.streaming.ingest import IngestJob, dedup_messages
from rillet.streaming.running import running_counts
from rillet.streaming.runner import run_available


def split_topic(source: str, parts: int) -> str:
    """Copy a landed topic into ``parts`` files cut in arrival order, in a new folder."""
    folder = tempfile.mkdtemp(prefix="topic-")
    table = pq.read_table(source).sort_by([("log_time", "ascending"), ("kafka_partition", "ascending"),
                                           ("kafka_offset", "ascending")])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
        os.utime(f"{folder}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return folder


def test_ingest_survives_restarts_and_replays(spark, tiny_dir):
    topic = split_topic(f"{tiny_dir}/sensor_messages.parquet", 4)
    out = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(3):
        job = IngestJob(spark, f"{out}/t")
        job.run(read_landed_stream(spark, topic, max_files_per_trigger=1), f"{out}/ck")
    expected = parse_readings(read_landed(spark, f"{tiny_dir}/sensor_messages.parquet"))
    got = job.readings()
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    quarantine = job.quarantine()
    expected_bad = reading_quarantine(read_landed(spark, f"{tiny_dir}/sensor_messages.parquet"))
    assert quarantine.count() == expected_bad.count() and quarantine.exceptAll(expected_bad).count() == 0


def test_stream_running_count_equals_batch(spark, tiny_dir):
    topic = split_topic(f"{tiny_dir}/word_messages.parquet", 3)
    out = tempfile.mkdtemp(prefix="rc-")
    tokens = tokenize(dedup_messages(read_landed_stream(spark, topic, max_files_per_trigger=1)))
    counted = running_counts(tokens, "word", ["log_time", "kafka_partition", "kafka_offset", "pos"],
                             keep=["kafka_partition", "kafka_offset", "pos"])
    run_available(counted.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", f"{out}/ck").option("path", f"{out}/data"))
    got = spark.read.parquet(f"{out}/data")
    expected = running_word_count(tokenize(distinct_messages(
        read_landed(spark, f"{tiny_dir}/word_messages.parquet")))).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_csv_relay_round_trip(spark, data_root):
    """Every relayed value reads back, with a standard CSV reader, as the reading's own fields."""
    readings = parse_readings(read_landed(spark, f"{data_root}/odd/sensor_messages.parquet"))
    encoded = readings.select("id", "ts", "temp", encode_csv(["id", "ts", "temp"]).alias("value"))
    rows = encoded.collect()
    assert rows
    for row in rows:
        (fields,) = list(csv.reader([row.value]))
        assert (fields[0], int(fields[1]), float(fields[2])) == (row.id, row.ts, row.temp), row.value


def _stream_vs_batch(spark, tiny_dir, build_stream, batch_frame, parts=3):
    topic = split_topic(f"{tiny_dir}/sensor_messages.parquet", parts)
    out = tempfile.mkdtemp(prefix="run-")
    stream = keep_good(decode_messages(dedup_messages(read_landed_stream(spark, topic, max_files_per_trigger=1))))
    result = build_stream(stream)
    run_available(result.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", f"{out}/ck").option("path", f"{out}/data"))
    got = spark.read.parquet(f"{out}/data").select(*batch_frame.columns)
    assert got.count() == batch_frame.count()
    assert got.exceptAll(batch_frame).count() == 0


def keep_good(decoded):
    from rillet.operators.parsing import READING_COLUMNS, keep_rows
    return keep_rows(decoded, F.col("reason").isNull(), READING_COLUMNS)


def test_stream_running_forms_equal_batch(spark, tiny_dir):
    from rillet.plans import sensors
    from rillet.streaming import running as sr
    cases = [
        (sr.stream_over_arrival, sensors.over_arrival_count_max),
        (sr.stream_rolling_max, sensors.rolling_max_temp),
        (sr.stream_max_changelog, sensors.sensor_group_max_changelog),
        (lambda s: sr.stream_row_windows(s, 5, 2), sensors.row_slide_count_5_2),
        (lambda s: sr.stream_row_windows(s, 5), sensors.row_tumble_count_5),
        (lambda s: sr.stream_jumps(s).where("jump").select("kafka_partition", "kafka_offset", "id",
                                                           "prev_temp", "temp"), sensors.jump_alerts),
    ]
    for build, batch in cases:
        _stream_vs_batch(spark, tiny_dir, build, batch(spark, tiny_dir))


def test_stream_warnings_equal_batch_but_pending(spark, tiny_dir):
    """The stream emits the batch job's rows, except deadlines still pending when input ends."""
    from rillet.plans import sensors, streams
    stream = streams.sensor_count_warnings_stream(spark, tiny_dir)
    batch = sensors.kafka_sensor_count_warnings(spark, tiny_dir)
    assert stream.exceptAll(batch).count() == 0
    missing = batch.exceptAll(stream).collect()
    last = spark.read.parquet(f"{tiny_dir}/sensor_messages.parquet").agg(F.max("log_time")).first()[0]
    assert all(r.channel == "warn" and r.deadline.replace(tzinfo=None) > last.replace(tzinfo=None)
               - __import__("datetime").timedelta(hours=1) for r in missing)


def test_slide_count_late_stream_equals_batch(spark, data_root):
    from rillet.plans import sensors, streams
    data_dir = f"{data_root}/odd"
    got = streams.slide_count_late_stream(spark, data_dir)
    want = sensors.slide_count_late(spark, data_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_csv_values_decode_back(spark, tiny_dir):
    from rillet.sources.topic import decode_csv_values
    readings = parse_readings(read_landed(spark, f"{tiny_dir}/sensor_messages.parquet"))
    relayed = readings.select("kafka_partition", "kafka_offset", "log_time",
                              encode_csv(["id", "ts", "temp"]).alias("value"))
    back = decode_csv_values(relayed).where(F.col("id").isNotNull())
    nonempty = readings.where(F.col("id") != "").select("kafka_partition", "kafka_offset", "log_time",
                                                         "id", "ts", "temp")
    assert back.exceptAll(readings.select(*back.columns)).count() == 0
    assert nonempty.exceptAll(back).count() == 0


def test_window_functions_run_on_a_stream(spark, tiny_dir):
    from rillet.operators import windows
    from rillet.operators.watermarks import with_event_time
    from rillet.plans import sensors
    from rillet.streaming.windows import keep_windows_current
    topic = split_topic(f"{tiny_dir}/sensor_messages.parquet", 3)
    out = tempfile.mkdtemp(prefix="win-")
    stream = keep_good(decode_messages(dedup_messages(read_landed_stream(spark, topic, max_files_per_trigger=1))))
    counts = windows.tumble_count(with_event_time(stream), "rt", "10 seconds")
    got = keep_windows_current(spark, counts, f"{out}/t", f"{out}/ck").select(
        "id", "window_start", "window_end", "cnt")
    want = sensors.tumble_count_10s(spark, tiny_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_first_occurrences_equal_batch(spark, tiny_dir):
    from rillet.plans import words
    from rillet.streaming.running import stream_first_occurrences
    topic = split_topic(f"{tiny_dir}/word_messages.parquet", 3)
    out = tempfile.mkdtemp(prefix="first-")
    firsts = stream_first_occurrences(tokenize(dedup_messages(
        read_landed_stream(spark, topic, max_files_per_trigger=1))))
    run_available(firsts.writeStream.outputMode("append").format("parquet")
                  .option("checkpointLocation", f"{out}/ck").option("path", f"{out}/data"))
    got = spark.read.parquet(f"{out}/data").select("word", "kafka_partition", "kafka_offset", "pos")
    want = words.first_occurrence_words(spark, tiny_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_over_event_time_stream_equals_batch(spark, tiny_dir):
    from rillet.plans import sensors
    from rillet.streaming.over_event_time import OverEventTimeJob
    topic = split_topic(f"{tiny_dir}/sensor_messages.parquet", 3)
    out = tempfile.mkdtemp(prefix="oet-")
    job = OverEventTimeJob(spark, f"{out}/o")
    job.run(read_landed_stream(spark, topic, max_files_per_trigger=1), f"{out}/ck")
    got = job.rows().select("kafka_partition", "kafka_offset", "id", "ts", "cnt")
    want = sensors.over_event_time_count(spark, tiny_dir)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
