"""Streams that lag, tables stored as folders, resumed jobs, and single values at the edge of what is allowed."""

import csv
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.functions.readings import differs_by_more, exact_sum
from rillet.operators.parsing import parse_readings, reading_quarantine
from rillet.operators.watermarks import with_watermark_column
from rillet.operators.words import tokenize
from rillet.plans import sensors, streams
from rillet.sinks.kafka import encode_csv
from rillet.sources.topic import LANDED_SCHEMA, arrival_order, read_landed, read_landed_stream
from rillet.streaming.ingest import IngestJob


@pytest.fixture(scope="module")
def by_partition(tiny_dir):
    """A data folder whose sensor topic is a folder with one file per topic partition, the last ones lagging."""
    folder = tempfile.mkdtemp(prefix="folder-table-")
    for name in os.listdir(tiny_dir):
        if not name.startswith("sensor_messages"):
            os.symlink(f"{tiny_dir}/{name}", f"{folder}/{name}")
    topic = f"{folder}/sensor_messages.parquet"
    os.mkdir(topic)
    table = pq.read_table(f"{tiny_dir}/sensor_messages.parquet")
    for i, part in enumerate(sorted(set(table["kafka_partition"].to_pylist()))):
        pq.write_table(table.filter([p == part for p in table["kafka_partition"].to_pylist()]), f"{topic}/part-{i}.parquet")
        os.utime(f"{topic}/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    return folder


def test_lagging_partitions_lose_nothing(spark, by_partition, tiny_dir):
    out = tempfile.mkdtemp(prefix="lagging-")
    stream = read_landed_stream(spark, f"{by_partition}/sensor_messages.parquet", max_files_per_trigger=1)
    job = IngestJob(spark, f"{out}/t")
    job.run(stream, f"{out}/ck")
    landed = read_landed(spark, f"{tiny_dir}/sensor_messages.parquet")
    for found, expected in ((job.readings(), parse_readings(landed)), (job.quarantine(), reading_quarantine(landed))):
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


def test_folder_table_gives_the_same_hash(spark, by_partition, tiny_dir):
    source = read_landed_stream(spark, f"{by_partition}/sensor_messages.parquet", max_files_per_trigger=1)
    found = [sorted(map(str, f.collect())) for f in (
        streams.sensor_latest_temp_hash(spark, tiny_dir), streams.sensor_latest_temp_hash(spark, by_partition),
        streams.sensor_latest_temp_hash(spark, tiny_dir, source=source))]
    assert found[0] == found[1] == found[2]


def test_job_resumes_with_more_input(spark, by_partition, tiny_dir):
    folder, run = tempfile.mkdtemp(prefix="growing-"), tempfile.mkdtemp(prefix="run-")
    files = sorted(os.listdir(f"{by_partition}/sensor_messages.parquet"))
    for some in (files[:1], files[1:]):
        for name in some:
            shutil.copy(f"{by_partition}/sensor_messages.parquet/{name}", folder)
        counts = streams.kafka_sensor_count_jdbc_upsert(spark, tiny_dir, run, read_landed_stream(spark, folder))
    expected = streams.kafka_sensor_count_jdbc_upsert(spark, tiny_dir)
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, expected.collect()))


def _landed(spark, values):
    return spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], LANDED_SCHEMA)


def test_trailing_newlines_are_part_of_the_text(spark):
    assert [r.reason for r in reading_quarantine(_landed(spark, ["a,5\n,1.0", "a,5,1.0"])).collect()] == ["ts"]
    assert [r.word for r in tokenize(_landed(spark, ["a  \n"])).orderBy("pos").collect()] == ["a", "", "\n"]


def test_huge_temperatures_do_not_stop_sums_or_jumps(spark):
    rows = spark.createDataFrame([("a", 1e30, 2.0), ("b", 0.1, 0.1), ("b", 0.2, 10.2)], "id string, temp double, prev double")
    assert dict(rows.groupBy("id").agg(exact_sum(F.col("temp"))).collect()) == {"a": 1e30, "b": 0.3}
    assert [r[0] for r in rows.select(differs_by_more(F.col("temp"), F.col("prev"), 10.0)).collect()] == [True, False, False]


def test_event_time_in_microseconds_keeps_the_watermark(spark):
    rows = spark.sql("""select 0 kafka_partition, id kafka_offset, timestamp_seconds(id) log_time,
                        if(id = 1, 1772409600000000, id) ts from range(4)""")
    found = with_watermark_column(rows, arrival_order(), "log_time").orderBy("kafka_offset").collect()
    assert [r.wm is None for r in found] == [True, False, False, False] and found[2].wm.year == found[3].wm.year == 9999


def test_csv_doubles_quotes(spark):
    line = spark.createDataFrame([('a"b', 1, 2.5)], "id string, ts long, temp double").select(encode_csv(["id", "ts", "temp"])).first()[0]
    assert next(csv.reader([line]))[0] == 'a"b'


def test_arrival_filters_reach_the_scan(spark, tiny_dir):
    some = sensors.parse_readings(spark, tiny_dir).where("kafka_partition = 0 and log_time > timestamp'2026-03-03'")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = some._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(kafka_partition,0)" in pushed and "GreaterThan(log_time" in pushed
