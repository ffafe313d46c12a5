"""Retries, clock lags, time-weighted means, silent sensors, landing ranges and the glossary, on their own small examples.

All readings, offsets and lines are made up for the tests.
"""

import datetime as dt
import random
import re
import tempfile
import unicodedata
from collections import Counter, defaultdict

from rillet.operators import curation
from rillet.operators.glossary import glossary
from rillet.operators.parsing import parse_readings
from rillet.sources.topic import LANDED_SCHEMA
from rillet.streaming import batches
from rillet.streaming.landing import LandingJob
from tests.builders import landed, sensor_lines

EPOCH = dt.datetime(1970, 1, 1)


def arrived(spark, rows):
    """Readings of one sensor from (arrival in seconds, ts, temp)."""
    return parse_readings(landed(spark, sensor_lines([("s", ts, temp) for _, ts, temp in rows]),
                                 times=[EPOCH + dt.timedelta(seconds=at) for at, _, _ in rows]))


def curated(spark, rows):
    found = curation.with_true_event_time(curation.without_retries(arrived(spark, rows)))
    return [tuple(r) for r in found.orderBy("kafka_offset").select("kafka_offset", "event_ts", "clock_lag").collect()]


def test_retries_go_and_a_slow_clock_is_set_right(spark):
    assert curated(spark, [(100.5, 90, 20), (101.9, 90, 20), (103.2, 92, 20), (110, 100, 20)]) == [
        (0, 100, 10), (2, 102, 10), (3, 110, 10)]


def test_a_retry_of_a_retry_goes_too_and_one_second_is_no_lag(spark):
    assert curated(spark, [(10, 9, 20), (12, 9, 20), (14, 9, 20), (16.5, 9, 20)]) == [(0, 9, 0), (3, 9, 0)]


def test_event_times_at_the_ends_of_64_bits(spark):
    assert curated(spark, [(5, -2**63, 1)]) == [(0, 5, None)]
    assert curated(spark, [(5, 2**63 - 1, 1)]) == [(0, 5, 5 - (2**63 - 1))]


def test_hourly_means_weigh_by_time(spark):
    rows = arrived(spark, [(1, 3000, 10), (2, 3300, 99), (3, 3300, 20), (4, 3900, 40)])
    assert sorted(map(tuple, curation.hourly_means(rows).collect())) == [("s", 0, 600, 15.0), ("s", 3600, 300, 20.0)]
    rows = arrived(spark, [(1, -100, 5), (2, 9000, 7), (3, 2**63 - 1, 8)])
    assert sorted(map(tuple, curation.hourly_means(rows).collect())) == [
        ("s", -3600, 100, 5.0), ("s", 0, 3500, 5.0), ("s", 7200, 1800, 7.0), ("s", 10800, 1800, 7.0)]


def test_silence_must_be_longer_than_any_pause(spark):
    known = spark.createDataFrame([("gone", 3), ("s", 2)], "id string, ct long")
    rows = arrived(spark, [(10, 1, 1), (14, 2, 1)])
    found = lambda now: sorted((r.id, r.silence_s, r.longest_pause_s) for r in curation.silent_sensors(rows, known, now).collect())
    assert found(18_000_000) == [("gone", None, None)]
    assert found(18_500_000) == [("gone", None, None), ("s", 4.5, 4.0)]


def test_landing_ranges_in_any_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK", 8)
    offsets = [5, 6, 6, 9, 7, 12, *range(14, 40), 41]
    message = lambda o: (0, o, EPOCH + dt.timedelta(seconds=o), None)
    for cuts in ([0, len(offsets)], [0, 3, 4, 20, len(offsets)]):
        job = LandingJob(spark, tempfile.mkdtemp(prefix="landing-"))
        assert job.ranges().count() == 0
        for batch in range(len(cuts) - 1):
            some = spark.createDataFrame([message(o) for o in offsets[cuts[batch]:cuts[batch + 1]]], LANDED_SCHEMA)
            job.process(some, batch)
            job.process(some, batch)
        assert sorted(map(tuple, job.ranges().collect())) == [(0, 5, 7, None), (0, 9, 9, 1), (0, 12, 12, 2), (0, 14, 39, 1), (0, 41, 41, 1)]
    late = spark.createDataFrame([message(8)], LANDED_SCHEMA)
    job.process(late, 9)
    assert (0, 5, 9, None) in set(map(tuple, job.ranges().collect()))


LINES = ["lo,lo. Lo", "straße STRASSE", "ﬁle File FILE", "café café CAFÉ cafe", "", None, " 42á ́x ½", "ΣΑΣ σας σασ"]


def plain_glossary(lines):
    """The same by a plain loop over characters."""
    counts = Counter()
    for line in lines:
        word = ""
        for letter in (line or "") + " ":
            kind = unicodedata.category(letter)[0]
            if kind in "LN" or (kind == "M" and word):
                word += letter
            elif word:
                counts[word] += 1
                word = ""
    entries = defaultdict(dict)
    for word, n in counts.items():
        folded = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", unicodedata.normalize("NFD", word).casefold()).casefold())
        entries[folded][word] = n
    return sorted((min(e, key=lambda w: (-e[w], w.encode())), sum(e.values()), len(e)) for e in entries.values())


def test_glossary_joins_spellings(spark):
    found = lambda lines: sorted(map(tuple, glossary(spark.createDataFrame([(x,) for x in lines], "value string")).collect()))
    assert found(["lo,lo. Lo"]) == [("lo", 3, 2)]
    assert found(LINES) == plain_glossary(LINES)
    chance = random.Random(3)
    mixed = [" ".join(chance.choice(re.split(r"\s", "".join(filter(None, LINES)))) for _ in range(5)) for _ in range(50)]
    assert found(mixed) == plain_glossary(mixed)
    counts = lambda form: sorted(n for _, n, _ in found([unicodedata.normalize(form, x) for x in LINES if x]))
    assert counts("NFC") == counts("NFD")
