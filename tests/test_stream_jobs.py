"""Jobs on committed batch tables: stops, replays, late copies, extreme event times, and their own examples."""

import datetime as dt
import tempfile

import pytest

from rillet.operators.parsing import reading_quarantine
from rillet.plans import sensors, streams
from rillet.sources.topic import read_landed, read_landed_stream
from rillet.streaming.batches import StreamJob
from rillet.streaming.no_drop import NoDropAlertJob
from rillet.streaming.stores import SensorStores
from tests.builders import BASE, landed, sensor_lines
from tests.test_streams import split_topic

#: An event time that a sender wrote in microseconds.
MICROS = 1_772_409_600_000_000


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def new_folder():
    return tempfile.mkdtemp(prefix="job-")


def topic(spark, times_and_ids, first=0):
    """Readings (id, ts) as messages in arrival order from offset ``first``."""
    frame = landed(spark, sensor_lines([(i, ts, 20.5) for i, ts in times_and_ids]),
                   times=[BASE + dt.timedelta(seconds=first + k) for k in range(len(times_and_ids))])
    return frame.withColumn("kafka_offset", frame.kafka_offset + first)


class Messages(StreamJob):
    def outputs(self, messages, batch):
        return {"messages": messages}


def test_offset_ranges_stay_small_and_a_late_copy_counts_once(spark):
    job, times = Messages(spark, new_folder()), [("s", k) for k in range(100)]
    for batch in range(4):
        job.process(topic(spark, times, 100 * batch), batch)
        seen = job.tables.latest("seen", ["kafka_partition", "block"]).collect()
        assert len(seen) == 1 and [tuple(r) for r in seen[0].ranges] == [(0, 100 * batch + 99)]
    job.process(topic(spark, times, 0).unionByName(topic(spark, times[:1], 5000)), 4)
    assert job.tables.rows("messages").count() == 401
    assert [tuple(r) for r in job.tables.latest("seen", ["kafka_partition", "block"]).first().ranges] == [(0, 399), (5000, 5000)]


def test_keyed_tables_written_whole_keep_every_key(spark, monkeypatch):
    monkeypatch.setattr("rillet.streaming.batches.WHOLE_EVERY", 2)
    job = SensorStores(spark, new_folder())
    for batch in range(4):
        job.process(topic(spark, [(f"s{batch}", 1), ("all", 2)], 10 * batch), batch)
    assert rows(job.tables.latest("counts", ["id"])) == [("all", 4), *[(f"s{b}", 1) for b in range(4)]]
    assert job.tables.rows("quarantine").count() == 0


class FailingOnce:
    """A store that takes nothing the first time it is written to."""

    def __init__(self):
        self.failed, self.stored = False, {}

    def write(self, rows, batch):
        if not self.failed:
            self.failed = True
            raise RuntimeError("the store is away")
        self.stored |= {r[0]: r[1] for r in rows.collect()}


class Keeping(FailingOnce):
    """A store that is always there."""

    def __init__(self):
        super().__init__()
        self.failed = True


def test_a_stop_between_two_stores_changes_nothing(spark, data_root):
    data_dir, run = f"{data_root}/odd", new_folder()
    source = lambda: read_landed_stream(spark, split, max_files_per_trigger=1)
    split = split_topic(f"{data_dir}/sensor_messages.parquet", 3)
    database, hashes = Keeping(), FailingOnce()
    with pytest.raises(Exception, match="the store is away"):
        streams.sensor_stores_from_topic(spark, data_dir, run, source(), database, hashes)
    found = streams.sensor_stores_from_topic(spark, data_dir, run, source(), database, hashes)
    counts = {r.id: r.ct for r in streams.kafka_sensor_count_jdbc_upsert(spark, data_dir).collect()}
    temps = {r.field: r.value for r in streams.sensor_latest_temp_hash(spark, data_dir).collect()}
    assert {r.id: (r.ct, r.temp_text) for r in found.collect()} == {i: (counts.get(i), temps.get(i)) for i in {*counts, *temps}}
    assert database.stored.items() <= counts.items() and hashes.stored.items() <= temps.items()
    job = SensorStores(spark, f"{run}/tables")
    assert rows(job.quarantine()) == rows(reading_quarantine(read_landed(spark, f"{data_dir}/sensor_messages.parquet")))
    assert all(len(r.id) > 20 for r in job.too_long().collect())


def test_a_resumed_window_count_gives_each_window_once(spark, tiny_dir):
    split, run = split_topic(f"{tiny_dir}/sensor_messages.parquet", 2), new_folder()
    whole = streams.tumble_count_10s_drop_late(spark, tiny_dir)
    first = streams.tumble_count_10s_drop_late(spark, tiny_dir, run, read_landed_stream(spark, split, max_files_per_trigger=1))
    assert set(rows(first)) <= set(rows(whole)) and first.count() < whole.count()
    last = streams.tumble_count_10s_drop_late(spark, tiny_dir, run, read_landed_stream(spark, split), finished=True)
    assert rows(last) == rows(whole)


def test_no_drop_alert_of_an_event_time_in_microseconds(spark):
    folder = new_folder()
    topic(spark, [("a", 5), ("b", MICROS)]).write.parquet(f"{folder}/sensor_messages.parquet")
    assert rows(sensors.no_drop_alerts_event_time(spark, folder)) == [("a", 5, 15), ("b", MICROS, MICROS + 10)]


def sessions_plainly(readings, gap=5, delay=2):
    """Late readings and sessions, one reading at a time."""
    newest, opened, closed, late = None, [], [], []
    for at, (key, ts) in enumerate(readings):
        wm = None if newest is None else newest - delay
        if wm is not None:
            closed += [s for s in opened if wm >= s[2] + gap]
            opened = [s for s in opened if wm < s[2] + gap]
        near = [s for s in opened if s[0] == key and s[1] - gap <= ts <= s[2] + gap]
        if near or wm is None or wm < ts + gap:
            opened = [s for s in opened if s not in near]
            opened.append((key, min([ts, *[s[1] for s in near]]), max([ts, *[s[2] for s in near]]), 1 + sum(s[3] for s in near)))
        else:
            late.append(at)
        newest = ts if newest is None else max(newest, ts)
    return late, sorted(opened + closed)


def made_up_readings():
    """Invented event times that jump about, so that sessions merge, close and miss readings."""
    import random
    draw, now, found = random.Random(4), 100, []
    for _ in range(300):
        now += draw.choice([0, 1, 2, 3, 9])
        found.append((draw.choice("aab"), now - draw.choice([0, 0, 0, 1, 4, 6, 9, 15])))
    return found


def test_text_files_that_keep_arriving(spark):
    folder, run = new_folder(), new_folder()
    texts = ["lo lo a\r\n\nlo  b\r\r\n", "lo é lo\n" * 50, "a lo\rlo\n"]
    for number, text in enumerate(texts):
        with open(f"{folder}/{number}.txt", "w", encoding="utf-8", newline="") as file:
            file.write(text)
        found = streams.text_folder_running_word_count(spark, folder, run, target_rows=10)
    words = [w for t in texts for line in t.split("\n")[:-1] for w in (line.removesuffix("\r").split(" "))]
    want = sorted((w, k + 1) for w in set(words) for k in range(words.count(w)))
    assert sorted(map(tuple, found.collect())) == want


def alerts_plainly(readings, interval=10, delay=2):
    """Alerts of readings (id, ts, temp) in arrival order, one sensor after the other."""
    newest, kept = None, []
    for key, ts, temp in readings:
        if newest is None or ts > newest - delay:
            kept.append((key, ts, temp))
        newest = ts if newest is None else max(newest, ts)
    found = []
    for sensor in {k for k, _, _ in kept}:
        last = deadline = None
        for _, ts, temp in sorted((r for r in kept if r[0] == sensor), key=lambda r: r[1]):
            if deadline is not None and ts > deadline:
                found.append((sensor, deadline - interval, deadline))
                deadline = None
            if last is None or temp > last and deadline is None:
                deadline = ts + interval
            elif temp < last:
                deadline = None
            last = temp
        if deadline is not None:
            found.append((sensor, deadline - interval, deadline))
    return sorted(a for a in found if a[2] <= newest - delay)


@pytest.mark.parametrize("cuts", [1, 4])
@pytest.mark.parametrize("readings", [
    [("a", ts, temp) for ts, temp in [(0, 10), (4, 12), (3, 11), (8, 12), (5, 1), (12, 13), (15, 9), (16, 10), (28, 11), (29, 12)]],
    [(key, ts, (ts * 7919 + k) % 5) for k, (key, ts) in enumerate(made_up_readings())]], ids=["example", "random"])
def test_no_drop_alerts_whatever_the_batches(spark, readings, cuts):
    job, size = NoDropAlertJob(spark, new_folder()), -(-len(readings) // cuts)
    for batch, at in enumerate(range(0, len(readings), size)):
        some = readings[at:at + size]
        times = [BASE + dt.timedelta(seconds=at + k) for k in range(len(some))]
        frame = landed(spark, sensor_lines(some), times=times)
        job.process(frame.withColumn("kafka_offset", frame.kafka_offset + at), batch)
    found = sorted(map(tuple, job.alerts().collect()))
    assert found == alerts_plainly(readings)
    if len(readings) == 10:
        assert found == [("a", 0, 10), ("a", 16, 26)]


def test_messages_of_a_large_batch_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("rillet.operators.scan.TASK_ROWS", 10)
    batch = topic(spark, [("s", k) for k in range(100)])
    messages = Messages(spark, new_folder())._new_messages(batch.unionByName(batch))
    assert messages.rdd.getNumPartitions() == 20 and messages.count() == 100
