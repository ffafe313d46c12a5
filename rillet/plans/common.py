"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators.parsing import parse_readings, rough_readings
from rillet.operators.scan import CHUNK, Chunking, deal, plan_chunking
from rillet.operators.watermarks import with_watermark_column
from rillet.session import parallelism
from rillet.sources.topic import ARRIVAL, arrival_order, distinct_messages, read_landed


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def sensor_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, "sensor_messages"))


def word_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, table_path(data_dir, "word_messages"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of the sensor topic, one per good message."""
    return parse_readings(sensor_landed(spark, data_dir))


def landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings with the copies of messages that landed twice, to be dropped as rows are dealt to a scan."""
    return parse_readings(sensor_landed(spark, data_dir), dedup=False)


def rough_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rough_readings(sensor_landed(spark, data_dir))


def dealt_readings(spark: SparkSession, data_dir: str, time_col: str = "log_time",
                   columns: tuple[str, ...] = ("temp",)) -> tuple[DataFrame, Chunking]:
    """Readings dealt by sensor for scans led by ``time_col``, with ``columns`` besides id and arrival, and their chunking."""
    rows = landed_readings(spark, data_dir).select(*ARRIVAL, "id", *columns)
    return deal(rows, ["id"], plan_chunking(rough_sensor_rows(spark, data_dir), ["id"], time_col))


def dealt_readings_with_wm(spark: SparkSession, data_dir: str, time_col: str, delay_seconds: float,
                           columns: tuple[str, ...] = ("ts", "temp")) -> tuple[DataFrame, Chunking]:
    """Readings with their watermark, and the chunking of scans by sensor led by ``time_col``."""
    rough = rough_sensor_rows(spark, data_dir)
    rows = landed_readings(spark, data_dir).select(*ARRIVAL, "id", *columns)
    rows, by_arrival = deal(rows, [], plan_chunking(rough, [], "log_time", min_chunks=4 * parallelism(spark)))
    rows = with_watermark_column(rows, arrival_order(), "log_time", delay_seconds=delay_seconds, keep_seconds="wm_s", chunking=by_arrival)
    return rows.drop(CHUNK, "wm"), plan_chunking(rough, ["id"], time_col)


def readings_with_wm(spark: SparkSession, data_dir: str, delay_seconds: float = 2.0) -> DataFrame:
    """Readings with ``wm`` (timestamp) and ``wm_s`` (whole seconds): the watermark when each arrived."""
    return with_watermark_column(readings(spark, data_dir), arrival_order(), "log_time",
                                 delay_seconds=delay_seconds, keep_seconds="wm_s")


def word_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(word_landed(spark, data_dir))
