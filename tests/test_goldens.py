"""Small worked examples and boundary cases, built from made-up readings."""

from pyspark.sql import functions as F

from rillet.operators import aggregates, changelog, detectors, lateness, transforms, windows
from rillet.operators.parsing import parse_readings
from rillet.operators.scan import fixed_chunking
from rillet.operators.watermarks import with_event_time, with_watermark_column
from rillet.sinks.hash import latest_per_key
from rillet.sources.topic import arrival_order
from tests.builders import SIX, landed, sensor_lines



def six(spark):
    return parse_readings(landed(spark, sensor_lines(SIX)), keep_text=True)


def by_offset(rows, *cols):
    return [tuple(r[c] for c in cols) for r in sorted(rows, key=lambda r: r.kafka_offset)]


def test_filter_threshold_and_modulo(spark):
    df = six(spark)
    assert sorted(r.kafka_offset for r in transforms.filter_threshold(df, 29).collect()) == [0, 3, 4, 5]
    assert sorted(r.kafka_offset for r in transforms.filter_modulo(df, 2, 0).collect()) == [2, 4]


def test_split_high_low_boundary(spark):
    rows = SIX + [("sensor_2", 1547718210, 30.0)]
    tagged = transforms.split_select(parse_readings(landed(spark, sensor_lines(rows))), 30)
    got = {r.kafka_offset: r.tag for r in tagged.collect()}
    assert [o for o, t in got.items() if t == "high"] == [0, 3, 4, 5] or \
        sorted(o for o, t in got.items() if t == "high") == [0, 3, 4, 5]
    assert got[6] == "low"
    assert transforms.select_tags(tagged, ["high", "low"]).count() == 7


def test_rolling_and_reduce_max(spark):
    df = six(spark).where(F.col("id") == "sensor_1")
    rolled = aggregates.rolling_max(df, arrival_order(), "log_time").collect()
    assert by_offset(rolled, "ts", "max_temp") == [(1547718199, 35.8), (1547718199, 36.5),
                                                    (1547718199, 36.5)]
    reduced = aggregates.reduce_latest_max(df, arrival_order(), "log_time").collect()
    assert by_offset(reduced, "ts", "max_temp") == [(1547718199, 35.8), (1547718200, 36.5),
                                                     (1547718201, 36.5)]


def test_group_max_and_changelog(spark):
    df = six(spark)
    assert {r.id: r.max_temp for r in aggregates.group_max(df).collect()} == {
        "sensor_1": 36.5, "sensor_6": 15.4, "sensor_7": 6.7, "sensor_10": 38.1}
    log = changelog.running_max_changelog(df.where(F.col("id") == "sensor_1"), arrival_order(), "log_time",
                                          keep=["kafka_offset"]).orderBy("kafka_offset", "__step")
    assert [(r.is_add, r.max_temp) for r in log.collect()] == [(True, 35.8), (False, 35.8), (True, 36.5)]


def test_latest_hash_keeps_raw_text(spark):
    df = six(spark)
    latest = {r.field: r.value for r in latest_per_key(df, "id", "temp_text", arrival_order()).collect()}
    assert latest["sensor_1"] == "34.2"


def test_event_time_windows(spark):
    df = with_event_time(six(spark).where(F.col("id") == "sensor_1"))
    base = 1547718000

    def rel(rows, col):
        return sorted((int(r.window_start.timestamp()) - base, r[col]) for r in rows)

    assert rel(windows.tumble_sum(df, "rt", "10 seconds").collect(), "temp_sum") == [(190, 35.8), (200, 70.7)]
    assert rel(windows.tumble_count(df, "rt", "10 seconds").collect(), "cnt") == [(190, 1), (200, 2)]
    assert rel(windows.slide_count(df, "rt", "10 seconds", "5 seconds").collect(), "cnt") == [
        (190, 1), (195, 3), (200, 2)]
    sessions = windows.session_windows(df, "ts", 5, order_tiebreak=arrival_order()).collect()
    assert [(int(r.window_start.timestamp()) - base, int(r.window_end.timestamp()) - base, r.cnt)
            for r in sessions] == [(199, 206, 3)]


def trend(spark):
    points = [(0, 10), (4, 12), (8, 12), (11, 13), (15, 9), (16, 9), (18, 10), (28, 8), (30, 25),
              (31, 35), (32, 35)]
    return parse_readings(landed(spark, sensor_lines([("s", t, v) for t, v in points])))


def test_jump_alerts_boundary(spark):
    alerts = detectors.jump_alerts(trend(spark), arrival_order(), "log_time", 10).collect()
    assert [r.ts for r in alerts] == [30]
    flags = detectors.with_jumps(trend(spark), arrival_order(), "log_time", 10).collect()
    assert sum(r.jump for r in flags) == 1 and len(flags) == 11


def test_no_drop_alerts_event_time(spark):
    order = [F.col("ts")] + arrival_order()
    got = detectors.no_drop_alerts_seconds(trend(spark), order, "ts", clock="event_time").collect()
    assert sorted((r.armed_at, r.deadline) for r in got) == [(0, 10), (30, 40)]
    kept = detectors.no_drop_alerts_seconds(trend(spark), order, "ts", clock="event_time",
                                            flush=False).collect()
    assert sorted((r.armed_at, r.deadline) for r in kept) == [(0, 10)]


def test_row_windows(spark):
    df = trend(spark)
    tumble = windows.row_tumble_count(df, arrival_order(), "log_time", 5).orderBy("window_no").collect()
    assert [(r.window_no, r.cnt) for r in tumble] == [(0, 5), (1, 5)]
    slide = windows.row_slide_count(df, arrival_order(), "log_time", 5, 2).orderBy("row_no").collect()
    assert [r.cnt for r in slide] == [2, 4, 5, 5, 5]


def test_over_event_time_recorded_output(spark):
    ts = [199, 200, 202, 199, 200, 204, 202, 206, 206, 207]
    ids = ["sensor_1"] * 5 + ["sensor_4"] + ["sensor_1"] * 4
    temps = [35.8, 33, 23, 35.8, 33, 22, 23, 33, 33, 22]
    rows = [(i, 1547718000 + t, v) for i, t, v in zip(ids, ts, temps)]
    df = with_watermark_column(parse_readings(landed(spark, sensor_lines(rows))), arrival_order(), "log_time",
                               delay_seconds=0, keep_seconds="wm_s")
    kept = df.where(F.col("wm_s").isNull() | (F.col("ts") > F.col("wm_s")))
    got = {r.kafka_offset: r.cnt for r in aggregates.event_time_running_count(kept, arrival_order()).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 5: 1, 7: 4, 9: 5}


def test_lateness_classes_and_side_output(spark):
    ts = [101, 106, 103, 107, 102, 108, 104]
    df = with_watermark_column(parse_readings(landed(spark, sensor_lines([("s", t, 1) for t in ts]))),
                               arrival_order(), "log_time", delay_seconds=2, keep_seconds="wm_s")
    classes = {r.kafka_offset: r["class"] for r in lateness.classify(df, "ts", 5, None, 1).collect()}
    assert [classes[i] for i in range(7)] == ["on_time", "on_time", "on_time", "on_time",
                                              "late_allowed", "on_time", "too_late"]
    sums = {int(r.window_start.timestamp()): (r.temp_sum, r.late_updates)
            for r in lateness.late_window_sum(df, arrival_order(), "ts", 5, 1).collect()}
    assert sums == {100: (3.0, 1), 105: (3.0, 0)}
    assert [r.kafka_offset for r in lateness.late_rows(df, "ts", 5, None, 1).collect()] == [6]


def test_scan_results_do_not_depend_on_chunking(spark):
    df = trend(spark).unionByName(six(spark).drop("temp_text"))
    plain = aggregates.over_arrival(df, arrival_order(), "log_time").collect()
    for width in (1_000_000, 2_500_000, 7_000_000):
        chunked = aggregates.over_arrival(df, arrival_order(), "log_time",
                                          chunking=fixed_chunking(df, "log_time", width)).collect()
        assert sorted(map(tuple, chunked), key=str) == sorted(map(tuple, plain), key=str)


def test_event_times_beyond_the_timestamp_range_do_not_fail(spark):
    # Made-up readings whose ts fits 64 bits but no timestamp (valid under the parsing rules).
    rows = SIX + [("sensor_9", 9223372036854775807, 1.0), ("sensor_9", -9223372036854775808, 2.0)]
    df = parse_readings(landed(spark, sensor_lines(rows)))
    assert df.count() == 8
    marked = with_watermark_column(df, arrival_order(), "log_time", delay_seconds=2, keep_seconds="wm_s")
    frames = [
        marked,
        lateness.classify(marked, "ts", 5, None, 1),
        lateness.late_window_sum(marked, arrival_order(), "ts", 5, 1),
        windows.tumble_count(with_event_time(df), "rt", "10 seconds"),
        windows.session_windows(df, "ts", 5, order_tiebreak=arrival_order()),
        detectors.no_drop_alerts_seconds(df, [F.col("ts")] + arrival_order(), "ts"),
        aggregates.event_time_running_count(df, arrival_order()),
    ]
    for frame in frames:
        frame.collect()
    counts = windows.tumble_count(with_event_time(df), "rt", "10 seconds").agg(F.sum("cnt")).first()[0]
    assert counts == 6
