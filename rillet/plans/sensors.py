"""Jobs over the sensor topic: parsing, routing, running aggregates, windows, lateness, alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import aggregates, changelog, curation, detectors, lateness, sketches, transforms, windows
from rillet.operators.parsing import parse_id_ts, reading_quarantine as quarantine_rows
from rillet.operators.quality import ingest_quality
from rillet.functions.readings import exact_sum
from rillet.operators.scan import plan_chunking
from rillet.operators.watermarks import with_event_time, with_watermark_column
from rillet.plans.common import (dealt_readings, dealt_readings_with_wm, landed_readings, readings, readings_with_wm, rough_sensor_rows,
                                 sensor_landed, table_path)
from rillet.session import new_run_dir
from rillet.sinks.append import write_append
from rillet.sources.tables import read_table
from rillet.sources.topic import ARRIVAL, arrival_order

KEY = ["kafka_partition", "kafka_offset"]


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings (id, ts, temp), one per good message, landed copies counted once."""
    return readings(spark, data_dir)


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad message with the first check it failed."""
    return quarantine_rows(sensor_landed(spark, data_dir))


def ingest_quality_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: landed rows, messages, repeats, bad messages by reason, good and late readings."""
    return ingest_quality(sensor_landed(spark, data_dir))


def watermark_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its event time and the watermark (2 s bound) in force at arrival."""
    rows = with_event_time(readings_with_wm(spark, data_dir, 2.0))
    return rows.select(*KEY, "id", "rt", "wm")


def event_time_ddl_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor source declared with computed event time and a 5-second watermark."""
    rows = with_event_time(readings_with_wm(spark, data_dir, 5.0))
    return rows.select(*KEY, "id", "ts", "temp", "rt", "wm")


def proctime_source_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with processing time as a changelog of additions."""
    rows = readings(spark, data_dir).withColumn("pt", F.col("log_time"))
    return changelog.additions(rows.select(*KEY, "id", "ts", "temp", "pt")).select(
        *KEY, "is_add", "id", "ts", "temp", "pt")


def proctime_even_ts_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with an even event time, with their processing time."""
    rows = transforms.filter_modulo(readings(spark, data_dir), 2, 0, "ts")
    return rows.select(*KEY, "id", "ts", "temp", F.col("log_time").alias("pt"))


def csv_scan_temp_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings warmer than 29 degrees, labelled for an append-only output."""
    rows = transforms.filter_threshold(readings(spark, data_dir), 29.0).select(*KEY, "id", "ts", "temp")
    out = f"{new_run_dir(spark, 'temp-filter')}/filtered"
    write_append(rows, out, "filtered")
    return spark.read.parquet(out).select(*KEY, "id", "ts", "temp", "label")


def split_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged high (above 30) or low, both branches selected."""
    tagged = transforms.split_select(readings(spark, data_dir), 30.0)
    return transforms.select_tags(tagged, ["high", "low"]).select(*KEY, "id", "ts", "temp", "tag")


def connect_comap_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as (id, temp) and low readings whole, merged into one stream."""
    tagged = transforms.split_select(readings(spark, data_dir), 30.0)
    merged = transforms.connect_comap(tagged.where(F.col("tag") == "high"),
                                      tagged.where(F.col("tag") == "low"), key_cols=KEY)
    return merged.select(*KEY, "tag", "id", "ts", "temp")


def group_count_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor id (ids compared as exact strings)."""
    return aggregates.group_count(readings(spark, data_dir), "id", out="ct")


def group_max_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest temperature per sensor id."""
    return aggregates.group_max(readings(spark, data_dir), "id", "temp", "max_temp")


def over_arrival_count_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: its sensor's count and maximum so far in arrival order."""
    rows, chunking = dealt_readings(spark, data_dir)
    rows = aggregates.over_arrival(rows, arrival_order(), "log_time", chunking=chunking)
    return rows.select(*KEY, "id", "cnt", "max_temp")


def rolling_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: the sensor's highest temperature so far, with the ts of its first reading."""
    rows, chunking = dealt_readings(spark, data_dir, columns=("ts", "temp"))
    rows = aggregates.rolling_max(rows, arrival_order(), "log_time", chunking=chunking)
    return rows.select(*KEY, "id", "ts", "max_temp")


def reduce_latest_max_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: the sensor's highest temperature so far, beside the reading's own ts."""
    rows, chunking = dealt_readings(spark, data_dir, columns=("ts", "temp"))
    rows = aggregates.reduce_latest_max(rows, arrival_order(), "log_time", chunking=chunking)
    return rows.select(*KEY, "id", "ts", "max_temp")


def sensor_group_max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running maximum per sensor as a retract changelog, via SQL over the reading view."""
    view, chunking = dealt_readings(spark, data_dir)
    view.createOrReplaceTempView("sensor_readings")
    source = spark.sql("SELECT * FROM sensor_readings")
    rows = changelog.running_max_changelog(source, arrival_order(), "log_time", keep=KEY, chunking=chunking)
    return rows.select(*KEY, "is_add", "id", "max_temp")


def row_tumble_count_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five consecutive readings of a sensor form a window; a partial tail is not emitted."""
    rows, chunking = dealt_readings(spark, data_dir, columns=())
    return windows.row_tumble_count(rows, arrival_order(), "log_time", 5, chunking=chunking)


def row_slide_count_5_2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second reading of a sensor: the count of its last up to five readings."""
    rows, chunking = dealt_readings(spark, data_dir, columns=())
    return windows.row_slide_count(rows, arrival_order(), "log_time", 5, 2, chunking=chunking)


def _event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(readings(spark, data_dir))


def _landed_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = with_event_time(landed_readings(spark, data_dir))
    return rows.select(*ARRIVAL, "id", "temp", "rt")


def tumble_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second event-time windows (DataFrame form)."""
    return windows.tumble_count(_event_rows(spark, data_dir), "rt", "10 seconds")


# The SQL form of the 10-second tumbling count, over a view of readings with event time ``rt``.
TUMBLE_COUNT_SQL = """
SELECT id, w.start AS window_start, w.end AS window_end, cnt
FROM (SELECT id, window(rt, '10 seconds') AS w, count(*) AS cnt
      FROM sensor_readings_rt GROUP BY id, window(rt, '10 seconds'))
"""


def tumble_count_10s_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count written in Spark SQL."""
    _event_rows(spark, data_dir).createOrReplaceTempView("sensor_readings_rt")
    return spark.sql(TUMBLE_COUNT_SQL)


def tumble_sum_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor in 10-second event-time tumbling windows."""
    return windows.tumble_sum(_event_rows(spark, data_dir), "rt", "10 seconds")


def tumble_sum_record_50s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 50-second window: a reading with the first arrival's ts and the summed temperature."""
    return windows.tumble_sum_record(_event_rows(spark, data_dir), arrival_order(), "rt", "50 seconds")


def slide_sum_30s_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sum per sensor in 30-second event-time windows sliding every 5 seconds."""
    return windows.slide_sum(_landed_event_rows(spark, data_dir), "rt", "30 seconds", "5 seconds", copies=True)


def slide_count_10s_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second event-time windows sliding every 5 seconds."""
    return windows.slide_count(_landed_event_rows(spark, data_dir), "rt", "10 seconds", "5 seconds", copies=True)


# Sliding count in SQL: 10-second windows every 2 seconds, each told by the second in which it starts.
# The view has a reading once for every hour in which one of its windows may start.
HOP_COUNT_SQL = """
SELECT id, timestamp_seconds(start) AS window_start, timestamp_seconds(start + 10) AS window_end, count(*) AS cnt
FROM (SELECT id, hour, unix_seconds(rt) - pmod(unix_seconds(rt), 2) AS last FROM sensor_readings_by_hour)
LATERAL VIEW explode(sequence(last - 8, last, 2)) AS start
WHERE hour = floor(start / 3600) GROUP BY id, hour, start
"""


def hop_count_10s_2s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second windows hopping every 2 seconds, written in Spark SQL."""
    rows = windows.deal_by_hour(_landed_event_rows(spark, data_dir), "id", "rt", "10 seconds", copies=True)
    rows.createOrReplaceTempView("sensor_readings_by_hour")
    return spark.sql(HOP_COUNT_SQL)


def session_count_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in event-time sessions closed by a gap of more than 5 seconds."""
    rows, chunking = dealt_readings(spark, data_dir, "ts", ("ts",))
    return windows.session_windows(rows, "ts", 5, order_tiebreak=arrival_order(), chunking=chunking)


def sensor_sessions_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor burst (5-second gap): bounds, count, highest temperature and jump alerts."""
    rows, chunking = dealt_readings(spark, data_dir, columns=("ts", "temp"))
    flagged = detectors.with_jumps(rows, arrival_order(), "log_time", chunking=chunking)
    return windows.session_windows(
        flagged.select(*ARRIVAL, "id", "ts", "temp", "jump"), "ts", 5, order_tiebreak=arrival_order(),
        chunking=plan_chunking(rough_sensor_rows(spark, data_dir), ["id"], "ts"),
        aggs=[F.max("temp").alias("temp_max"), F.count(F.when(F.col("jump"), 1)).alias("jumps")])


def sensor_window_summary_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10-second window: count, temperature sum and maximum, and readings above 30."""
    rows = _event_rows(spark, data_dir)
    return windows.time_window_agg(rows, ["id"], "rt", "10 seconds", [
        F.count(F.lit(1)).alias("cnt"),
        exact_sum(F.col("temp")).alias("temp_sum"),
        F.max("temp").alias("temp_max"),
        F.count(F.when(F.col("temp") > 30, 1)).alias("high")])


def proc_tumble_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second processing-time tumbling windows."""
    return windows.tumble_count(readings(spark, data_dir), "log_time", "10 seconds")


def proc_slide_count_10s_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-second processing-time windows sliding every 5 seconds."""
    return windows.slide_count(landed_readings(spark, data_dir), "log_time", "10 seconds", "5 seconds", copies=True)


def proc_session_count_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in processing-time sessions closed by a gap of more than 5 seconds."""
    rows, chunking = dealt_readings(spark, data_dir, columns=())
    return windows.session_windows(rows, "log_time", 5, order_tiebreak=arrival_order(), chunking=chunking)


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading in its 5-second window classed on_time, late_allowed (1 s lateness) or too_late."""
    rows = lateness.classify(readings_with_wm(spark, data_dir, 2.0), "ts", 5, None, 1.0)
    return rows.select(*KEY, "id", "window_start", "wm", "class")


def kafka_sensor_late_tumble_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the late-tolerant 5-second sum; the streaming form lives in rillet.streaming."""
    rows = readings_with_wm(spark, data_dir, 2.0)
    out = lateness.late_window_sum(rows, arrival_order(), "ts", 5, 1.0)
    return out.select("id", "window_start", "window_end", "ts", "temp_sum", "late_updates")


def late_rows_tumble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the late-tolerant 5-second sum: readings that no window accepted."""
    rows = lateness.late_rows(readings_with_wm(spark, data_dir, 2.0), "ts", 5, None, 1.0)
    return rows.select(*KEY, "id", "ts", "temp")


def _id_ts_with_wm(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_watermark_column(parse_id_ts(sensor_landed(spark, data_dir)), arrival_order(),
                                 "log_time", delay_seconds=2.0, keep_seconds="wm_s")


def slide_count_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per sensor in 30-second windows sliding every 5 seconds, with 2 s delay and 2 s lateness.

    The messages with their watermark are written once to the shared folder; the counts and
    the side output of messages too late for all their windows are both read from there.
    """
    run = new_run_dir(spark, "slide-late")
    _id_ts_with_wm(spark, data_dir).write.parquet(f"{run}/messages")
    messages = spark.read.parquet(f"{run}/messages")
    lateness.late_rows(messages, "ts", 30, 5, 2.0).select(*KEY, "id", "ts").write.parquet(f"{run}/late")
    counts = lateness.late_window_count(messages, "ts", 30, 5, 2.0)
    counts.select("id", "window_start", "window_end", "cnt", "late_updates").write.parquet(f"{run}/counts")
    return spark.read.parquet(f"{run}/counts")


def late_rows_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the late sliding count: messages too late for all six of their windows."""
    rows = lateness.late_rows(_id_ts_with_wm(spark, data_dir), "ts", 30, 5, 2.0)
    return rows.select(*KEY, "id", "ts")


def tumble_count_10s_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the 10-second count that drops readings for closed windows."""
    out = lateness.drop_late_window_count(readings_with_wm(spark, data_dir, 2.0), "ts", 10)
    return out.select("id", "window_start", "window_end", "cnt")


def over_event_time_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per sensor in event-time order, dropping readings at or behind the watermark.

    The chunking of the per-sensor scan is planned on the readings themselves, so the
    watermark scan is not run a second time just to size it.
    """
    rows, chunking = dealt_readings_with_wm(spark, data_dir, "ts", 0.0, columns=("ts",))
    kept = rows.where(F.col("wm_s").isNull() | (F.col("ts") > F.col("wm_s"))).drop("wm_s")
    counted = aggregates.event_time_running_count(kept, arrival_order(), chunking=chunking)
    return counted.select(*KEY, "id", "ts", "cnt")


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose temperature differs from the sensor's previous reading by more than 10 degrees."""
    rows, chunking = dealt_readings(spark, data_dir)
    rows = detectors.jump_alerts(rows, arrival_order(), "log_time", 10.0, chunking=chunking)
    return rows.select(*KEY, "id", "prev_temp", "temp")


def jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with a flag: did it jump by more than 10 degrees from the sensor's previous reading."""
    rows, chunking = dealt_readings(spark, data_dir)
    rows = detectors.with_jumps(rows, arrival_order(), "log_time", 10.0, chunking=chunking)
    return rows.select(*KEY, "id", "temp", "jump")


def jump_alert_counts_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings and temperature-jump alerts (change of more than 10 degrees)."""
    rows, chunking = dealt_readings(spark, data_dir)
    return detectors.jump_alert_counts(rows, arrival_order(), "log_time", 10.0, chunking=chunking)


def no_drop_alerts_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature has not fallen for 10 seconds of event time."""
    order = [F.col("ts")] + arrival_order()
    rows, chunking = dealt_readings(spark, data_dir, "ts", ("ts", "temp"))
    return detectors.no_drop_alerts_seconds(rows, order, "ts", clock="event_time", interval_seconds=10.0, chunking=chunking)


def no_drop_alerts_watermark_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-drop alert in arrival order with deadlines taken from the 2-second watermark."""
    rows, chunking = dealt_readings_with_wm(spark, data_dir, "log_time", 2.0)
    return detectors.no_drop_alerts_seconds(rows, arrival_order(), "log_time", clock="watermark",
                                            interval_seconds=10.0, delay_seconds=2.0,
                                            chunking=chunking)


def proc_no_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature has not fallen for 10 seconds of processing (broker) time."""
    rows, chunking = dealt_readings(spark, data_dir)
    return detectors.no_drop_alerts_timestamps(rows, arrival_order(), "log_time", interval_seconds=10.0, chunking=chunking)


def kafka_sensor_count_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count per sensor (channel count) and processing-time no-drop warnings (channel warn).

    One pass writes the counts (``channel=count``) and the warnings (``channel=warn``)
    to separate folders: the main output and the side output.
    """
    rows, chunking = dealt_readings(spark, data_dir)
    both = detectors.count_with_warnings(rows, arrival_order(), "log_time", 10.0, chunking=chunking)
    run = new_run_dir(spark, "count-warnings")
    both.write.partitionBy("channel").parquet(f"{run}/out")
    return spark.read.parquet(f"{run}/out").select(*both.columns)


def approx_distinct_sensors_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute event-time window: exact readings and an HLL estimate of distinct sensors."""
    return sketches.approx_distinct_per_window(_event_rows(spark, data_dir), "rt", "id",
                                               "60 seconds", "readings", "sensors_est")


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: p50/p99/p999 of arrival delay (log time minus event time) and its maximum, to size watermarks."""
    return sketches.delay_quantiles(readings(spark, data_dir))


def sensor_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor: readings, median and p99 arrival delay, maximum delay and late readings (2 s bound).

    Finds sensors whose clocks run behind and sizes per-sensor watermark delays.
    """
    return sketches.delay_profile(readings_with_wm(spark, data_dir, 2.0))


def curated_readings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Readings without sender retries, with event times corrected for sensors whose clocks run wrong.

    The table is written to ``readings`` in the folder ``run``.
    """
    run = run or new_run_dir(spark, "curated")
    curation.without_retries(readings(spark, data_dir)).write.parquet(f"{run}/sent_once")
    rows = curation.with_true_event_time(spark.read.parquet(f"{run}/sent_once"))
    rows.select(*KEY, "id", "ts", "event_ts", "clock_lag", "temp").write.parquet(f"{run}/readings")
    return spark.read.parquet(f"{run}/readings")


def sensor_hourly_mean_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor and hour, weighted by the time for which each temperature held."""
    return curation.hourly_means(readings(spark, data_dir))


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors silent for longer than they ever paused, and those of the count table that the topic doesn't have."""
    now = sensor_landed(spark, data_dir).agg(F.unix_micros(F.max("log_time"))).first()[0]
    rows, chunking = dealt_readings(spark, data_dir, columns=())
    return curation.silent_sensors(rows, read_table(spark, table_path(data_dir, "sensor_ct")), now, chunking)
