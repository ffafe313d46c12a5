"""Sinks: replay-safe keyed tables, upsert statements, and partition-wise writers."""

import json
import os
import tempfile

from rillet.sinks.hash import HashWriter
from rillet.sinks.jdbc import JdbcUpsert
from rillet.sinks.keyed import KeyedTable
from rillet.sinks.search import SearchIndexWriter, search_documents


def test_keyed_table_upserts_and_replays(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-") + "/t", ["word"])
    table.seed(spark.createDataFrame([("a", 5), ("b", 7)], "word string, count bigint"))
    batch = spark.createDataFrame([("a", 1), ("c", 2)], "word string, count bigint")
    table.upsert(batch, 0)
    table.upsert(batch, 0)
    table.upsert(spark.createDataFrame([("a", 3)], "word string, count bigint"), 1)
    assert sorted(map(tuple, table.current().collect())) == [("a", 3), ("b", 7), ("c", 2)]


def test_upsert_statements():
    merge = JdbcUpsert("jdbc:x", "sensorCT", ["id"], ["ct"]).statement("s0")
    assert merge == ("MERGE INTO sensorCT t USING s0 s ON t.id = s.id WHEN MATCHED THEN UPDATE SET "
                     "ct = s.ct WHEN NOT MATCHED THEN INSERT (id, ct) VALUES (s.id, s.ct)")
    mysql = JdbcUpsert("jdbc:x", "wordcount", ["word"], ["count"], dialect="mysql").statement("s1")
    assert mysql == ("INSERT INTO wordcount (word, count) SELECT word, count FROM s1 "
                     "ON DUPLICATE KEY UPDATE count = VALUES(count)")


class FileClient:
    """A made-up client for the tests: appends every call as one JSON line to a file."""

    def __init__(self, path):
        self.path = path

    def hset(self, name, mapping):
        with open(self.path, "a") as out:
            out.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

    def bulk(self, index, actions):
        with open(self.path, "a") as out:
            out.write(json.dumps({"index": index, "actions": actions}) + "\n")


def _calls(folder):
    lines = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            lines += [json.loads(line) for line in f]
    return lines


def test_hash_writer_sends_every_field(spark):
    folder = tempfile.mkdtemp(prefix="hash-")

    def factory():
        return FileClient(os.path.join(folder, f"{os.getpid()}-{id(object())}.jsonl"))

    rows = spark.createDataFrame([(f"sensor_{i}", str(i)) for i in range(25)], "field string, value string")
    HashWriter("Sensor", factory, chunk=4).write(rows.repartition(3))
    sent = {}
    for call in _calls(folder):
        assert call["name"] == "Sensor"
        sent.update(call["mapping"])
    assert sent == {f"sensor_{i}": str(i) for i in range(25)}


def test_search_writer_ids_follow_words(spark):
    folder = tempfile.mkdtemp(prefix="index-")

    def factory():
        return FileClient(os.path.join(folder, f"{os.getpid()}-{id(object())}.jsonl"))

    counts = spark.createDataFrame([("lo", 3), ("Lo", 1), ("", 2)], "word string, count bigint")
    docs = search_documents(counts, "word", ["word", "count"])
    SearchIndexWriter("words", factory, bulk_size=2).write(docs)
    indexed = {doc_id: json.loads(body) for call in _calls(folder) for doc_id, body in call["actions"]}
    assert len(indexed) == 3
    assert sorted((b["word"], b["count"]) for b in indexed.values()) == [("", 2), ("Lo", 1), ("lo", 3)]


def test_keyed_table_snapshots_keep_the_content(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="kt-") + "/t", ["k"], snapshot_every=2)
    expected = {}
    for epoch in range(7):
        rows = [(f"k{epoch % 3}", epoch), (f"n{epoch}", epoch)]
        table.upsert(spark.createDataFrame(rows, "k string, v bigint"), epoch)
        if epoch == 4:
            table.upsert(spark.createDataFrame(rows, "k string, v bigint"), epoch)
        expected.update(dict(rows))
        assert dict(map(tuple, table.current().collect())) == expected
    assert dict(map(tuple, table.current(before_epoch=3).collect())) == {
        "k0": 0, "k1": 1, "k2": 2, "n0": 0, "n1": 1, "n2": 2}
