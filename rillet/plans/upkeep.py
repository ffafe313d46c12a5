"""Jobs that keep tables right over many runs, and check them against the topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.readings import exact_temp, message_fields, parse_temp, parse_ts
from rillet.functions.timecols import seconds_to_timestamp
from rillet.operators.parsing import parse_readings, reading_quarantine
from rillet.plans.common import sensor_landed, table_path
from rillet.session import new_run_dir
from rillet.sources.tables import read_table
from rillet.sources.topic import ARRIVAL, MESSAGE_KEY
from rillet.streaming.batches import BatchTables
from rillet.streaming.stores import KEY_LENGTH

HOUR = 3600


class HourlyTable:
    """Readings per sensor and hour of event time, brought up to date by one run for each day of arrivals.

    A run adds what its messages bring to each hour, however long ago that was.  It is committed
    once, so that the same day can be run again without effect.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = BatchTables(spark, folder)

    def run(self, day: dt.date, landed: DataFrame) -> None:
        """Add the messages that arrived on one day."""
        number = day.toordinal()
        if self.tables.is_done(number):
            return
        start, exact = F.floor(F.col("ts") / HOUR) * HOUR, exact_temp(F.col("temp"))
        hours = parse_readings(landed).groupBy("id", start.alias("start")).agg(
            F.count(F.lit(1)).alias("cnt"), F.when(F.count(exact) == F.count("temp"), F.try_sum(exact)).alias("exact_sum"),
            F.sum("temp").alias("plain_sum"), F.max("temp").alias("temp_max"))
        self.tables.commit(number, {"hours": hours.withColumn("run", F.lit(day))})

    def rows(self) -> DataFrame | None:
        """One row per sensor and hour over all runs, with the days that first and last brought a reading for it."""
        hours = self.tables.rows("hours")
        exact = F.when(F.count("exact_sum") == F.count("plain_sum"), F.try_sum("exact_sum")).cast("double")
        return hours and hours.groupBy("id", "start").agg(
            F.sum("cnt").alias("cnt"), F.coalesce(exact, F.sum("plain_sum")).alias("temp_sum"), F.max("temp_max").alias("temp_max"),
            F.min("run").alias("first_run"), F.max("run").alias("last_run")).select(
            "id", seconds_to_timestamp(F.col("start")).alias("window_start"), seconds_to_timestamp(F.col("start") + HOUR).alias("window_end"),
            "cnt", "temp_sum", "temp_max", "first_run", "last_run")


def sensor_hourly_table(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The hourly table after one run for each day on which messages arrived, in order."""
    landed, table = sensor_landed(spark, data_dir), HourlyTable(spark, run or new_run_dir(spark, "hourly"))
    days = [r[0] for r in landed.select(F.to_date("log_time").alias("day")).distinct().orderBy("day").collect()]
    for day in days:
        begins = dt.datetime.combine(day, dt.time())
        table.run(day, landed.where((F.col("log_time") >= begins) & (F.col("log_time") < begins + dt.timedelta(days=1))))
    return table.rows()


def leniently_read(quarantined: DataFrame) -> DataFrame:
    """Bad messages with ``id``, ``ts`` and ``temp`` where they pass under lenient rules, else nulls.

    Semicolons separate the fields of a message without commas; spaces around the event time and
    its fraction are ignored.
    """
    value = F.col("value")
    fields = F.when(value.contains(","), message_fields(value)).otherwise(message_fields(value, ";"))
    rows = quarantined.withColumn("fields", fields)
    whole = F.regexp_replace(F.trim(F.get("fields", F.lit(1))), r"(?<=[0-9])\.[0-9]+\z", "")
    rows = rows.withColumn("new_ts", parse_ts(whole)).withColumn("new_temp", parse_temp(F.get("fields", F.lit(2))))
    passes = (F.size("fields") >= 3) & F.col("new_ts").isNotNull() & F.col("new_temp").isNotNull()
    return rows.withColumn("recovered", F.coalesce(passes, F.lit(False))).select(
        *quarantined.columns, "recovered", F.when(F.col("recovered"), F.get("fields", F.lit(0))).alias("id"),
        F.when(F.col("recovered"), F.col("new_ts")).alias("ts"), F.when(F.col("recovered"), F.col("new_temp")).alias("temp"))


def recover(tables: BatchTables, quarantined: DataFrame) -> None:
    """Move quarantined messages that pass under lenient rules into the table ``readings``, the others into ``quarantine``.

    Messages that an earlier run has dealt with stay where they are.
    """
    done = [t.select(*MESSAGE_KEY) for t in (tables.rows("readings"), tables.rows("quarantine")) if t is not None]
    for keys in done:
        quarantined = quarantined.join(keys, MESSAGE_KEY, "left_anti")
    rows = leniently_read(quarantined).persist()
    tables.commit(max(tables.commits, default=-1) + 1, {
        "readings": rows.where("recovered").drop("recovered"),
        "quarantine": rows.where("not recovered").drop("recovered", "id", "ts", "temp")})
    rows.unpersist()


def quarantine_recovery(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Every quarantined message with the reading that lenient rules make of it, if any, after moving those that pass."""
    tables = BatchTables(spark, run or new_run_dir(spark, "recovery"))
    recover(tables, reading_quarantine(sensor_landed(spark, data_dir)))
    columns = [*MESSAGE_KEY, "reason"]
    readings = tables.rows("readings").select(*columns, F.lit(True).alias("recovered"), "id", "ts", "temp")
    return readings.unionByName(tables.rows("quarantine").select(*columns, F.lit(False).alias("recovered")), allowMissingColumns=True)


def sensor_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose stored count or latest temperature is not what the topic says."""
    found = parse_readings(sensor_landed(spark, data_dir), keep_text=True)
    latest = F.max_by("temp_text", F.struct(*ARRIVAL)).alias("topic_temp")
    topic = found.groupBy("id").agg(F.count(F.lit(1)).alias("n"), latest).select(
        "id", F.when(F.length("id") <= KEY_LENGTH, F.col("n")).alias("topic_ct"), "topic_temp")
    counts = read_table(spark, table_path(data_dir, "sensor_ct")).select("id", F.col("ct").alias("stored_ct"))
    temps = read_table(spark, table_path(data_dir, "sensor_hash")).select(F.col("field").alias("id"), F.col("value").alias("stored_temp"))
    same = F.col("stored_ct").eqNullSafe(F.col("topic_ct")) & F.col("stored_temp").eqNullSafe(F.col("topic_temp"))
    return topic.join(counts, "id", "full").join(temps, "id", "full").where(~same).select(
        "id", "stored_ct", "topic_ct", "stored_temp", "topic_temp")
