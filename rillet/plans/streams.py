"""Streaming jobs: the landed topic is read as a file stream and processed in micro-batches.

Each job processes the input that is available and returns the content of its output
table.  Output and checkpoints lie in the folder ``run``: call the job again with the
same folder to resume where it stopped, after a failure or when more input has come.
Without one, it begins anew in a fresh folder under the shared checkpoint folder.
``source`` puts another stream of landed messages, such as ``read_kafka_lines`` gives, in
place of the landed topic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.parsing import READING_COLUMNS, decode_messages, keep_rows
from rillet.operators.words import tokenize
from rillet.plans.common import table_path
from rillet.session import new_run_dir
from rillet.sinks.hash import HashWriter, latest_per_key
from rillet.sinks.jdbc import JdbcUpsert
from rillet.sinks.kafka import encode_csv
from rillet.sinks.keyed import KeyedTable
from rillet.sinks.search import SearchIndexWriter, search_documents
from rillet.sources.files import query_stream, read_line_stream
from rillet.sources.tables import read_table
from rillet.sources.topic import ARRIVAL, LANDED_SCHEMA, read_landed_stream
from rillet.streaming.alerts import stream_no_drop_alerts
from rillet.streaming.batches import StreamJob
from rillet.streaming.counts import CountJob, RunningCountJob
from rillet.streaming.ingest import IngestJob, dedup_messages
from rillet.streaming.landing import LandingJob
from rillet.streaming.late_windows import LateWindowJob
from rillet.streaming.no_drop import NoDropAlertJob
from rillet.streaming.over_event_time import OverEventTimeJob
from rillet.streaming.runner import run_available
from rillet.streaming.running import running_counts
from rillet.streaming.sessions import SessionJob
from rillet.streaming.stores import KEY_LENGTH, SensorStores


def sensor_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """``source`` if given, else the landed sensor topic as a file stream (one file or a folder of them)."""
    return source if source is not None else read_landed_stream(spark, f"{data_dir}/sensor_messages.parque[t]")


def word_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    """``source`` if given, else the landed text topic as a file stream (one file or a folder of them)."""
    return source if source is not None else read_landed_stream(spark, f"{data_dir}/word_messages.parque[t]")


def _readings(messages: DataFrame) -> DataFrame:
    return keep_rows(decode_messages(messages), F.col("reason").isNull(), [*READING_COLUMNS, "temp_text"])


def _reading_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None) -> DataFrame:
    return _readings(dedup_messages(sensor_stream(spark, data_dir, source)))


def _with_prior(current: DataFrame, spark: SparkSession, data_dir: str, table: str, key: str) -> DataFrame:
    """The rows of a store: those of the stream, and for other keys what the store held before."""
    prior = read_table(spark, table_path(data_dir, table)).select(*current.columns)
    return current.unionByName(prior.join(current, key, "left_anti"))


def sensor_ingest_exactly_once(spark: SparkSession, data_dir: str, run: str | None = None,
                               source: DataFrame | None = None) -> DataFrame:
    """Ingest the sensor topic into readings and quarantine tables, exactly once across restarts."""
    run = run or new_run_dir(spark, "sensor-ingest")
    job = IngestJob(spark, f"{run}/tables")
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.readings()


def sensor_stores_from_topic(spark: SparkSession, data_dir: str, run: str | None = None, source: DataFrame | None = None,
                             database: JdbcUpsert | None = None, hashes: HashWriter | None = None) -> DataFrame:
    """Keep the sensor count table, the latest-temperature hash and the quarantine current in one pass over the topic."""
    run = run or new_run_dir(spark, "sensor-stores")
    job = SensorStores(spark, f"{run}/tables", database, hashes)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    counts = job.counts(read_table(spark, table_path(data_dir, "sensor_ct")))
    hashed = job.temperatures(read_table(spark, table_path(data_dir, "sensor_hash")))
    return counts.join(hashed.select(F.col("field").alias("id"), F.col("value").alias("temp_text")), "id", "full")


def kafka_sensor_count_jdbc_upsert(spark: SparkSession, data_dir: str, run: str | None = None, source: DataFrame | None = None,
                                   database: JdbcUpsert | None = None) -> DataFrame:
    """Readings per sensor kept current in the table sensorCT(id, ct) by upsert.

    Ids longer than the key column's 20 characters stay in the job's own totals.
    """
    run, fits = run or new_run_dir(spark, "sensor-ct"), F.length("id") <= KEY_LENGTH
    job = CountJob(spark, f"{run}/tables", _readings, "id", "ct",
                   database and (lambda totals, batch: database.write(totals.where(fits), batch)))
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return _with_prior(job.totals().where(fits), spark, data_dir, "sensor_ct", "id")


def kafka_word_count_mysql_upsert(spark: SparkSession, data_dir: str, run: str | None = None, source: DataFrame | None = None,
                                  database: JdbcUpsert | None = None) -> DataFrame:
    """Word counts since the job started, kept current in wordcount(word, count) by upsert."""
    run = run or new_run_dir(spark, "wordcount")
    job = CountJob(spark, f"{run}/tables", tokenize, "word", "count", database and database.write)
    job.run(word_stream(spark, data_dir, source), f"{run}/checkpoint")
    return _with_prior(job.totals(), spark, data_dir, "wordcount", "word")


def kafka_word_count_search_index(spark: SparkSession, data_dir: str, run: str | None = None, source: DataFrame | None = None,
                                  index: SearchIndexWriter | None = None) -> DataFrame:
    """One search document per word with its current count; the id is derived from the word."""
    run = run or new_run_dir(spark, "word-index")
    job = CountJob(spark, f"{run}/tables", tokenize, "word", "count",
                   index and (lambda totals, batch: index.write(search_documents(totals, "word", ["word", "count"]), batch)))
    job.run(word_stream(spark, data_dir, source), f"{run}/checkpoint")
    return search_documents(job.totals(), "word", ["word", "count"])


def word_stores_from_topic(spark: SparkSession, data_dir: str, run: str | None = None, source: DataFrame | None = None,
                           writers: tuple[Callable[[DataFrame, int], None], ...] = ()) -> DataFrame:
    """Keep the word count table, the search index and the set of seen words current in one pass over the text topic.

    ``writers`` get the changed totals (word, count) of every batch before its commit, one after the
    other, to upsert them into stores outside.
    """
    def write(totals: DataFrame, batch: int) -> None:
        for writer in writers:
            writer(totals, batch)

    run = run or new_run_dir(spark, "word-stores")
    job = CountJob(spark, f"{run}/tables", tokenize, "word", "count", write)
    job.run(word_stream(spark, data_dir, source), f"{run}/checkpoint")
    totals = job.totals()
    database = _with_prior(totals, spark, data_dir, "wordcount", "word").withColumnRenamed("count", "db_count")
    seen = _with_prior(totals.select("word"), spark, data_dir, "seen_words", "word").withColumn("seen", F.lit(True))
    return (database.join(totals.withColumnRenamed("count", "index_count"), "word", "full").join(seen, "word", "full")
            .select("word", "db_count", "index_count", F.coalesce("seen", F.lit(False)).alias("seen")))


def sensor_latest_temp_hash(spark: SparkSession, data_dir: str, run: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """The hash ``Sensor``: per sensor, the raw temperature text of its last arrival."""
    run = run or new_run_dir(spark, "sensor-hash")
    hash_table = KeyedTable(spark, f"{run}/Sensor", ["field"], order=ARRIVAL)
    arrival = [F.lit(None).cast(LANDED_SCHEMA[c].dataType).alias(c) for c in ARRIVAL]
    hash_table.seed(read_table(spark, table_path(data_dir, "sensor_hash")).select("field", "value", *arrival))

    def sink(batch: DataFrame, batch_id: int) -> None:  # a message that comes again changes nothing
        hash_table.upsert(latest_per_key(_readings(batch), "id", "temp_text", ARRIVAL), batch_id)

    run_available(sensor_stream(spark, data_dir, source).writeStream.option("checkpointLocation", f"{run}/checkpoint")
                  .foreachBatch(sink))
    return hash_table.current().select("field", "value")


class _Relay(StreamJob):
    """Messages for another topic, made from those of this one."""

    def __init__(self, spark: SparkSession, folder: str, make: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, folder)
        self.make = make

    def outputs(self, messages: DataFrame, batch: int) -> dict[str, DataFrame]:
        return {"topic": self.make(messages)}


def _relayed(spark: SparkSession, stream: DataFrame, run: str, make: Callable[[DataFrame], DataFrame]) -> DataFrame:
    job = _Relay(spark, f"{run}/tables", make)
    job.run(stream, f"{run}/checkpoint")
    return job.tables.rows("topic").drop("batch")


def kafka_csv_topic_relay(spark: SparkSession, data_dir: str, run: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Typed readings relayed as CSV messages ``id,ts,temp`` to another topic."""
    return _relayed(spark, sensor_stream(spark, data_dir, source), run or new_run_dir(spark, "csv-relay"),
                    lambda messages: _readings(messages).select(
                        F.col("kafka_partition").alias("src_partition"), F.col("kafka_offset").alias("src_offset"),
                        encode_csv(["id", "ts", "temp"]).alias("value")))


def file_lines_to_topic(spark: SparkSession, data_dir: str, run: str | None = None,
                        source: DataFrame | None = None) -> DataFrame:
    """Every raw sensor line, unchanged, as a message value on a topic."""
    return _relayed(spark, sensor_stream(spark, data_dir, source), run or new_run_dir(spark, "lines-topic"),
                    lambda messages: messages.where(F.col("value").isNotNull()).select("value"))


def socket_line_word_count(spark: SparkSession, data_dir: str, run: str | None = None,
                           source: DataFrame | None = None) -> DataFrame:
    """Running word counts per occurrence from an endless line source (a watched folder)."""
    run = run or new_run_dir(spark, "line-word-count")
    job = RunningCountJob(spark, f"{run}/tables", tokenize, "word", [*ARRIVAL, "pos"])
    job.run(word_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.counted().select("kafka_partition", "kafka_offset", "pos", "word", "count")


def text_folder_running_word_count(spark: SparkSession, folder: str, run: str | None = None,
                                   max_files_per_trigger: int | None = None, target_rows: int | None = None) -> DataFrame:
    """Running word counts per occurrence over plain text files that keep arriving in ``folder``.

    A word with n occurrences gives the counts 1 to n.  Call again with the same ``run`` to go on
    with files added since.
    """
    run = run or new_run_dir(spark, "text-word-count")

    def tokens(lines: DataFrame) -> DataFrame:
        return tokenize(lines.withColumn("line", F.monotonically_increasing_id()), keep=["line"])

    job = RunningCountJob(spark, f"{run}/tables", tokens, "word", ["line", "pos"], landed=False, target_rows=target_rows)
    job.run(read_line_stream(spark, folder, max_files_per_trigger), f"{run}/checkpoint")
    return job.counted().select("word", "count")


# Caller-written SQL run over the live reading stream, registered as the view ``readings_stream``.
SENSOR_STATS_SQL = """
SELECT id, count(*) AS readings, max(temp) AS max_temp, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings_stream GROUP BY id
"""


def sql_query_over_stream(spark: SparkSession, data_dir: str, sql: str = SENSOR_STATS_SQL, run: str | None = None,
                          source: DataFrame | None = None) -> DataFrame:
    """Register the reading stream as a view, run caller SQL over it, keep the result current."""
    run = run or new_run_dir(spark, "sql-stream")
    result = KeyedTable(spark, f"{run}/result", ["id"])
    frame = query_stream(spark, _reading_stream(spark, data_dir, source).select(*READING_COLUMNS),
                         "readings_stream", sql)
    writer = (frame.writeStream.outputMode("update")
              .option("checkpointLocation", f"{run}/checkpoint")
              .foreachBatch(lambda df, bid: result.upsert(df, bid)))
    run_available(writer)
    return result.current()


def tumble_count_10s_drop_late(spark: SparkSession, data_dir: str, run: str | None = None,
                               source: DataFrame | None = None, finished: bool | None = None) -> DataFrame:
    """Streaming 10-second count per sensor; rows for closed windows are dropped, each window given once it is final.

    Windows still open at the end are given only if the stream is ``finished``.  It is taken to be
    if no ``run`` folder is given, since nothing can follow then.
    """
    finished, run = run is None if finished is None else finished, run or new_run_dir(spark, "drop-late")
    job = LateWindowJob(spark, f"{run}/tables", 10, 2, 0)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.counts(only_final=not finished).select("id", "window_start", "window_end", "cnt")


def kafka_sensor_late_tumble_sum(spark: SparkSession, data_dir: str, run: str | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """Streaming 5-second sum with 1 s allowed lateness; too-late rows go to a side output."""
    run = run or new_run_dir(spark, "late-sum")
    job = LateWindowJob(spark, f"{run}/tables", 5, 2, 1, with_sum=True)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.sums().select("id", "window_start", "window_end", "ts", "temp_sum", "late_updates")


def late_rows_session(spark: SparkSession, data_dir: str, run: str | None = None,
                      source: DataFrame | None = None) -> DataFrame:
    """Readings too late for any session of their sensor (gap 5 s, 2 s delay): the side output of the session count."""
    run = run or new_run_dir(spark, "late-sessions")
    job = SessionJob(spark, f"{run}/tables", 5, 2)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.late_rows()


def sensor_count_warnings_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """Running reading count per sensor on the main output; no-drop warnings on a separate side output.

    Both outputs are appended by their own streaming queries to their own tables;
    the returned frame is the two tables tagged by ``channel``.
    """
    run = run or new_run_dir(spark, "count-warnings")
    readings = _reading_stream(spark, data_dir, source).select(*READING_COLUMNS)
    counts = running_counts(readings, "id", ["log_time", "kafka_partition", "kafka_offset"],
                            keep=["kafka_partition", "kafka_offset"])
    warnings = stream_no_drop_alerts(readings, 10.0)
    for name, frame in (("main", counts), ("warn", warnings)):
        run_available(frame.writeStream.outputMode("append").format("parquet")
                      .option("checkpointLocation", f"{run}/checkpoint-{name}")
                      .option("path", f"{run}/{name}"))
    main = spark.read.parquet(f"{run}/main").select(
        F.lit("count").alias("channel"), "id", "kafka_partition", "kafka_offset", "count",
        F.lit(None).cast("timestamp").alias("armed_at"), F.lit(None).cast("timestamp").alias("deadline"))
    side = spark.read.parquet(f"{run}/warn").select(
        F.lit("warn").alias("channel"), "id", F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"), F.lit(None).cast("bigint").alias("count"),
        "armed_at", "deadline")
    return main.unionByName(side)


def slide_count_late_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                            source: DataFrame | None = None) -> DataFrame:
    """Streaming form of the late-tolerant sliding count: 30-second windows every 5 seconds,
    2 s out-of-orderness and 2 s allowed lateness; a bad temperature still counts."""
    run = run or new_run_dir(spark, "slide-late")
    job = LateWindowJob(spark, f"{run}/tables", 30, 2, 2, slide=5, require_temp=False)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.counts().select("id", "window_start", "window_end", "cnt", "late_updates")


def over_event_time_count_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                                 source: DataFrame | None = None) -> DataFrame:
    """Streaming form of the event-time running count with late readings dropped (zero delay)."""
    run = run or new_run_dir(spark, "over-event-time")
    job = OverEventTimeJob(spark, f"{run}/tables")
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.rows().select("kafka_partition", "kafka_offset", "id", "ts", "cnt")


def no_drop_alerts_event_time_stream(spark: SparkSession, data_dir: str, run: str | None = None,
                                     source: DataFrame | None = None) -> DataFrame:
    """Event-time no-drop alerts (10 s) on a stream with a 2-second watermark; later deadlines stay pending."""
    run = run or new_run_dir(spark, "event-alerts")
    job = NoDropAlertJob(spark, f"{run}/tables", 10, 2)
    job.run(sensor_stream(spark, data_dir, source), f"{run}/checkpoint")
    return job.alerts()


def topic_landing_ranges(spark: SparkSession, data_dir: str, run: str | None = None,
                         sources: dict[str, DataFrame] | None = None) -> DataFrame:
    """Unbroken offset ranges of each partition of both topics, and how many messages are missing between them.

    ``sources`` puts other streams of landed messages in place of the topics, by topic name.
    """
    run, found = run or new_run_dir(spark, "landing-ranges"), []
    streams = {"sensor_messages": sensor_stream, "word_messages": word_stream}
    for topic, stream in streams.items():
        job = LandingJob(spark, f"{run}/{topic}/tables")
        job.run(stream(spark, data_dir, (sources or {}).get(topic)), f"{run}/{topic}/checkpoint")
        found.append(job.ranges().select(F.lit(topic).alias("topic"), "*"))
    return found[0].unionByName(found[1])
