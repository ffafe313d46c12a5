"""Every exact job against its reference SQL, on the smallest scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

import pytest

from rillet.plans import reference_sql as sql
from rillet.plans import sensors, streams, upkeep, words
from tests.compare import diff

BATCH = {
    "parse_readings": sensors.parse_readings,
    "reading_quarantine": sensors.reading_quarantine,
    "ingest_quality_per_partition": sensors.ingest_quality_per_partition,
    "watermark_per_reading": sensors.watermark_per_reading,
    "event_time_ddl_source": sensors.event_time_ddl_source,
    "proctime_source_changelog": sensors.proctime_source_changelog,
    "proctime_even_ts_filter": sensors.proctime_even_ts_filter,
    "csv_scan_temp_filter": sensors.csv_scan_temp_filter,
    "split_high_low": sensors.split_high_low,
    "connect_comap_high_low": sensors.connect_comap_high_low,
    "group_count_per_sensor": sensors.group_count_per_sensor,
    "group_max_per_sensor": sensors.group_max_per_sensor,
    "over_arrival_count_max": sensors.over_arrival_count_max,
    "rolling_max_temp": sensors.rolling_max_temp,
    "reduce_latest_max_temp": sensors.reduce_latest_max_temp,
    "sensor_group_max_changelog": sensors.sensor_group_max_changelog,
    "row_tumble_count_5": sensors.row_tumble_count_5,
    "row_slide_count_5_2": sensors.row_slide_count_5_2,
    "tumble_count_10s": sensors.tumble_count_10s,
    "tumble_sum_10s": sensors.tumble_sum_10s,
    "tumble_sum_record_50s": sensors.tumble_sum_record_50s,
    "slide_sum_30s_5s": sensors.slide_sum_30s_5s,
    "slide_count_10s_5s": sensors.slide_count_10s_5s,
    "hop_count_10s_2s": sensors.hop_count_10s_2s,
    "session_count_5s": sensors.session_count_5s,
    "sensor_sessions_summary": sensors.sensor_sessions_summary,
    "sensor_window_summary_10s": sensors.sensor_window_summary_10s,
    "proc_tumble_count_10s": sensors.proc_tumble_count_10s,
    "proc_slide_count_10s_5s": sensors.proc_slide_count_10s_5s,
    "proc_session_count_5s": sensors.proc_session_count_5s,
    "lateness_classes": sensors.lateness_classes,
    "kafka_sensor_late_tumble_sum": sensors.kafka_sensor_late_tumble_sum,
    "late_rows_tumble": sensors.late_rows_tumble,
    "slide_count_late": sensors.slide_count_late,
    "late_rows_slide": sensors.late_rows_slide,
    "tumble_count_10s_drop_late": sensors.tumble_count_10s_drop_late,
    "over_event_time_count": sensors.over_event_time_count,
    "jump_alerts": sensors.jump_alerts,
    "jump_flags": sensors.jump_flags,
    "jump_alert_counts_per_sensor": sensors.jump_alert_counts_per_sensor,
    "no_drop_alerts_event_time": sensors.no_drop_alerts_event_time,
    "no_drop_alerts_watermark_anchor": sensors.no_drop_alerts_watermark_anchor,
    "proc_no_drop_alerts": sensors.proc_no_drop_alerts,
    "kafka_sensor_count_warnings": sensors.kafka_sensor_count_warnings,
    "tokenize_lines": words.tokenize_lines,
    "word_count_batch": words.word_count_batch,
    "running_word_count": words.running_word_count,
    "word_count_changelog": words.word_count_changelog,
    "first_occurrence_words": words.first_occurrence_words,
    "repeat_words_set_filter": words.repeat_words_set_filter,
    "filter_length_lines": words.filter_length_lines,
    "filter_keyword_lines": words.filter_keyword_lines,
    "line_running_count": words.line_running_count,
    "word_count_per_minute": words.word_count_per_minute,
    "new_words_per_minute": words.new_words_per_minute,
    "trending_words_per_hour": words.trending_words_per_hour,
    "curated_readings": sensors.curated_readings,
    "sensor_hourly_mean_temp": sensors.sensor_hourly_mean_temp,
    "silent_sensors": sensors.silent_sensors,
    "sensor_hourly_table": upkeep.sensor_hourly_table,
    "quarantine_recovery": upkeep.quarantine_recovery,
    "sensor_store_drift": upkeep.sensor_store_drift,
}

STREAMS = {
    "sensor_ingest_exactly_once": streams.sensor_ingest_exactly_once,
    "kafka_sensor_count_jdbc_upsert": streams.kafka_sensor_count_jdbc_upsert,
    "kafka_word_count_mysql_upsert": streams.kafka_word_count_mysql_upsert,
    "kafka_word_count_search_index": streams.kafka_word_count_search_index,
    "sensor_latest_temp_hash": streams.sensor_latest_temp_hash,
    "file_lines_to_topic": streams.file_lines_to_topic,
    "socket_line_word_count": streams.socket_line_word_count,
    "sql_query_over_stream": streams.sql_query_over_stream,
    "tumble_count_10s_drop_late": streams.tumble_count_10s_drop_late,
    "kafka_sensor_late_tumble_sum": streams.kafka_sensor_late_tumble_sum,
    "over_event_time_count_stream": streams.over_event_time_count_stream,
    "slide_count_late_stream": streams.slide_count_late_stream,
    "topic_landing_ranges": streams.topic_landing_ranges,
}


@pytest.mark.parametrize("name", sorted(BATCH))
def test_batch_job_matches_reference(spark, data_root, name):
    for folder in ("sf0.001", "odd"):
        data_dir = f"{data_root}/{folder}"
        assert diff(BATCH[name](spark, data_dir), getattr(sql, name.upper()), data_dir) is None, folder


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_job_matches_reference(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert diff(STREAMS[name](spark, data_dir), getattr(sql, name.upper()), data_dir) is None


def test_sql_form_equals_dataframe_form(spark, tiny_dir):
    a = sensors.tumble_count_10s(spark, tiny_dir)
    b = sensors.tumble_count_10s_sql(spark, tiny_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
