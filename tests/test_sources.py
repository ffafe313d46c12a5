"""File sources, table declarations and SQL over a live frame.  All file contents are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators.words import tokenize, word_count
from rillet.sinks.append import write_append
from rillet.sources.files import define_table, query_stream, read_csv_table, read_text
from rillet.streaming.runner import run_available
from tests.builders import SIX


def _write(folder, name, text):
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_csv_table_with_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "sensor.txt", "\n".join(f"{i},{ts},{t}" for i, ts, t in SIX) + "\n")
    rows = read_csv_table(spark, folder).collect()
    assert sorted((r.id, r.ts, r.temp) for r in rows) == sorted(SIX)
    assert read_csv_table(spark, folder).where(F.col("temp") > 29).count() == 4


def test_csv_table_fails_fast_on_bad_rows(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "sensor.txt", "sensor_1,1547718199,35.8\nsensor_2,soon,1.0\n")
    with pytest.raises(Exception):
        read_csv_table(spark, folder).collect()
    assert len(read_csv_table(spark, folder, mode="DROPMALFORMED").collect()) == 1


def test_text_lines_word_count(spark):
    folder = tempfile.mkdtemp(prefix="txt-")
    _write(folder, "a.txt", "red green red\nblue\n")
    _write(folder, "b.txt", "green red\n")
    counts = {r.word: r["count"] for r in word_count(tokenize(read_text(spark, folder), keep=[])).collect()}
    assert counts == {"red": 3, "green": 2, "blue": 1}


def test_define_table_and_sql_over_a_stream(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    _write(folder, "sensor.txt", "\n".join(f"{i},{ts},{t}" for i, ts, t in SIX) + "\n")
    stream = read_csv_table(spark, folder, stream=True)
    define_table(spark, "sensor_source", stream, computed={"hot": "temp > 30"}, event_time="ts",
                 delay="5 seconds")
    result = query_stream(spark, spark.table("sensor_source"), "readings_live",
                          "SELECT id, count(*) AS n, sum(CAST(hot AS INT)) AS hot FROM readings_live GROUP BY id")
    out = tempfile.mkdtemp(prefix="sql-")
    collected = []
    run_available(result.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/ck")
                  .foreachBatch(lambda df, bid: collected.append([tuple(r) for r in df.collect()])))
    assert sorted(collected[-1]) == [("sensor_1", 3, 3), ("sensor_10", 1, 1), ("sensor_6", 1, 0),
                                     ("sensor_7", 1, 0)]


def test_labelled_append(spark):
    out = tempfile.mkdtemp(prefix="append-") + "/t"
    df = spark.createDataFrame([(s[0], s[1], s[2]) for s in SIX], "id string, ts bigint, temp double")
    write_append(df.where("temp > 29"), out, "filtered")
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 4 and {r.label for r in rows} == {"filtered"}


def test_kafka_records_map_to_landed_topic(spark):
    import datetime as dt

    from rillet.operators.parsing import parse_readings
    from rillet.sources.topic import kafka_to_landed
    # Made-up records in the Kafka source's schema (the connector itself is not needed here).
    at = dt.datetime(2026, 3, 2)
    raw = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(f"{i},{ts},{t}".encode()), "sensors", 0, n, at, 0)
         for n, (i, ts, t) in enumerate(SIX)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    landed = kafka_to_landed(raw)
    assert landed.columns == ["kafka_partition", "kafka_offset", "log_time", "value"]
    assert sorted((r.id, r.ts, r.temp) for r in parse_readings(landed).collect()) == sorted(SIX)
