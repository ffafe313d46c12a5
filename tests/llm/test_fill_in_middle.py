"""Fill-in-middle texts against a plain version, and the way back to the text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from rillet.llm import fill_in_middle
from rillet.llm.fill_in_middle import restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_rows():
    """Invented texts of words, white space, non-ASCII characters and markers; some ids repeat or are null."""
    draw = random.Random(9)
    bits = ["word", "é", "漢字", "\U0001f600", " ", "  ", "\n", "\t", "\xa0", "<", "<P", ">"]
    texts = ["".join(draw.choice(bits) for _ in range(draw.randrange(30))) for _ in range(400)]
    return [*enumerate([None, "", " ", "a <P> b", "x<M>", *texts]), (7, "again a b c"), (7, "again a b c"), (None, "no id here")]


def plainly(doc_id, text, share=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sort_key(row):
    return repr(row)


def test_rows_are_those_of_the_plain_version_and_can_be_restored(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string").withColumn("id", F.lit("other"))
    made = fill_in_middle.fill_in_middle(docs, F.col("doc_id"), F.col("text"))
    rows = made.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *plainly(i, t), t or "") for i, t in made_up_rows()]
    assert sorted(map(tuple, rows), key=sort_key) == sorted(want, key=sort_key)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string")
    made = fill_in_middle.fill_in_middle(docs, F.col("doc_id"), F.col("text"), share=100, suffix_first=0)
    want = [(i, *plainly(i, t, 100, 0)) for i, t in made_up_rows()]
    assert sorted(map(tuple, made.collect()), key=sort_key) == sorted(want, key=sort_key)


def test_stretches_of_a_batch_cover_it_once(spark, monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(fill_in_middle, "PIECE", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 30, None, "b", "c" * 9, "", "d" * 11]})
    parts = list(fill_in_middle._slices(batch))
    assert [t for p in parts for t in p["text"].to_pylist()] == batch["text"].to_pylist()
    assert len(parts) == 3


def test_no_rows_and_one_very_long_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.fill_in_middle(none, F.col("doc_id"), F.col("text")).collect() == []
    text = "word " * 400_000
    long = spark.createDataFrame([(3, text)], "doc_id long, text string")
    row = fill_in_middle.fill_in_middle(long, F.col("doc_id"), F.col("text"), share=100).first()
    assert tuple(row)[1:] == plainly(3, text, 100)
