from pyspark.sql import functions as F

from rillet.operators.parsing import parse_readings, reading_quarantine
from rillet.operators.words import tokenize
from rillet.sources.topic import distinct_messages
from tests.builders import SIX, landed, sensor_lines


def test_six_readings_parse_in_order(spark):
    rows = parse_readings(landed(spark, sensor_lines(SIX))).orderBy("kafka_offset").collect()
    assert [(r.id, r.ts, r.temp) for r in rows] == SIX


def test_bad_messages_get_first_reason(spark):
    # Made-up dirty messages, one per failure kind, plus good edge cases.
    values = [None, "", "a,1", "a,1,,,", "a,1.5,3", "a, 1,3", "a,1,N/A", "a,1,NaN",
              "a,1,Infinity", "a,1,3O.5", "a,99999999999999999999,3",
              "a,1, 2.5 ", "a,-1,+3e2,extra,fields", " A ,+7,-0.5", "a;1;2"]
    df = landed(spark, values)
    bad = {r.kafka_offset: r.reason for r in reading_quarantine(df).collect()}
    good = {r.kafka_offset: (r.id, r.ts, r.temp) for r in parse_readings(df).collect()}
    assert bad == {0: "null", 1: "fields", 2: "fields", 3: "fields", 4: "ts", 5: "ts",
                   6: "temp", 7: "temp", 8: "temp", 9: "temp", 10: "ts", 14: "fields"}
    assert good == {11: ("a", 1, 2.5), 12: ("a", -1, 300.0), 13: (" A ", 7, -0.5)}


def test_landed_copies_count_once(spark):
    df = landed(spark, sensor_lines(SIX))
    doubled = df.unionAll(df.where(F.col("kafka_offset") < 3))
    assert parse_readings(doubled).count() == 6
    assert distinct_messages(doubled).count() == 6


def test_token_boundaries(spark):
    df = landed(spark, ["a  b  ", " a", "", "  ", None, "x\ty,z"])
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r.kafka_offset, []).append((r.pos, r.word))
    assert got == {0: [(0, "a"), (1, ""), (2, "b")], 1: [(0, ""), (1, "a")], 2: [(0, "")],
                   5: [(0, "x\ty,z")]}


def test_comma_separated_sample_counts(spark):
    from rillet.operators.words import word_count
    lines = ["alpha,bee,alpha,cat", "dog", "alpha", "emu", "alpha,dog"]
    counts = {r.word: r["count"] for r in word_count(tokenize(landed(spark, lines), sep=",")).collect()}
    assert counts == {"alpha": 4, "dog": 2, "bee": 1, "cat": 1, "emu": 1}
    spaced = {r.word: r["count"] for r in word_count(tokenize(landed(spark, lines))).collect()}
    assert spaced == {line: 1 for line in lines}
