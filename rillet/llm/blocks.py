"""Blocks of texts that ask the whole corpus about their contents.

Models over word sequences need counts of items (words, word pairs, passages) that are
too many for any one machine, and every text needs the counts of its own items.  Sending
an item for each place in each text would cost several times the text itself.  So texts
are put together in compressed blocks of a few megabytes.  A block sends each distinct
item once, as a sorted 64-bit number, to the slice of the number range that counts it.
The slice answers in the same order, with a few bits for each item, and the block looks
up its texts in the answer.

Slices get a bounded number of items, evenly since the numbers are hashes, and every
block sends an item once at most, so that no frequent item makes a slice larger.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved

BLOCK_BYTES = 4 << 20
SLICE_ITEMS = 2_000_000


@dataclass
class Block:
    """Some texts with their ids; ``answers`` holds, for each question, a row for every item that the block asked about."""

    part: int
    ids: list
    texts: list[str]
    answers: list[np.ndarray] = field(default_factory=list)


def _planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which packs well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _numbers(data: bytes, kind: type) -> np.ndarray:
    """Inverse of ``_planes``."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _answer(found: dict) -> np.ndarray:
    """A slice's answer to a block, one row for each item."""
    kind = np.uint64 if found["wide"] else np.uint32
    data = pa.decompress(found["answer"], np.dtype(kind).itemsize * found["width"] * found["items"], codec="zstd", asbytes=True)
    return _numbers(data, kind).reshape(-1, found["width"])


def make_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of the rows (id, text, part), kept in the shared folder; a block holds texts of one part only.

    Null texts become empty ones.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list[bytes]]] = {}
        number, held = TaskContext.get().partitionId() << 32, {}

        def row(part: int) -> pa.RecordBatch:
            nonlocal number
            ids, raws = waiting.pop(part)
            number += 1
            data = b"".join(raws)
            return pa.RecordBatch.from_pylist([{
                "block": number, "part": part, "ids": ids, "sizes": [len(r) for r in raws], "bytes": held.pop(part),
                "data": pa.compress(data, codec="zstd", asbytes=True)}], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([("block", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(batch.schema.field("id").type)),
                                          ("sizes", pa.list_(pa.int64())), ("bytes", pa.int64()), ("data", pa.binary())])
            for doc, text, part in zip(*(batch.column(c) for c in ("id", "text", "part")), strict=True):
                raw = (text.as_py() or "").encode("utf-8", "replace")
                part = part.as_py()
                ids, raws = waiting.setdefault(part, ([], []))
                ids.append(doc.as_py())
                raws.append(raw)
                held[part] = held.get(part, 0) + len(raw) + 1
                if held[part] >= BLOCK_BYTES:
                    yield row(part)
        for part in list(waiting):
            yield row(part)

    return saved(docs.select("id", "text", F.col("part").cast("int").alias("part")).mapInArrow(
        build, f"block long, part int, ids array<{kind}>, sizes array<long>, bytes long, data binary"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Block]]:
    """The blocks of some Arrow batches, with their numbers."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            sizes = row["sizes"].as_py()
            data = pa.decompress(row["data"].as_buffer(), decompressed_size=sum(sizes), codec="zstd", asbytes=True)
            ends = np.cumsum(sizes).tolist()
            block = Block(row["part"].as_py(), row["ids"].as_py(),
                          [data[end - size:end].decode("utf-8") for size, end in zip(sizes, ends, strict=True)])
            if "answers" in row:
                parts = sorted(row["answers"].as_py(), key=lambda a: (a["question"], a["slice"]))
                block.answers = [np.concatenate([_answer(a) for a in own])
                                 for _, own in groupby(parts, key=lambda a: a["question"])]
            yield row["block"].as_py(), block


def ask(blocks: DataFrame, items: Callable[[Block], np.ndarray],
        answer: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, dict[str, int]]],
        totals: list[str], question: int = 0) -> tuple[DataFrame, dict[str, int]]:
    """Give every block the corpus-wide answers about its items.

    ``items`` returns a block's items as unsigned 64-bit numbers, in any order and with
    repeats.  ``answer(items, parts, counts)`` is called for each slice with one entry for
    every item of every block, that block's part and how often the item is in it; it
    returns a row of unsigned 32-bit or 64-bit counts for each entry, and named sums over the slice.
    Returns the blocks with the answers for their sorted distinct items, and the sums of all
    slices.  Later questions are numbered upwards and may use the answers before them.
    """
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    slices = max(1, math.ceil(size / 4 / SLICE_ITEMS))
    edges = np.array([(i << 64) // slices for i in range(1, slices)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in _read(batches):
            found = np.sort(items(block))
            starts = np.flatnonzero(np.diff(found, prepend=found[:1] + np.uint64(1)))
            keys, counts = found[starts], np.diff(starts, append=len(found)).astype(np.uint32)
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            if rows:
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([i for i, _, _ in rows], pa.int32()),
                    "block": pa.array([number] * len(rows), pa.int64()),
                    "part": pa.array([block.part] * len(rows), pa.int32()),
                    "items": pa.array([_planes(keys[a:b]) for _, a, b in rows], pa.binary()),
                    "counts": pa.array([_planes(counts[a:b]) for _, a, b in rows], pa.binary())})

    names = ", ".join(f"{t} long" for t in totals)

    def reply(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_numbers(k, np.uint64) for k in rows["items"]]
        sizes = [len(k) for k in keys]
        found, sums = answer(np.concatenate(keys), np.repeat(rows["part"].to_numpy(), sizes),
                             np.concatenate([_numbers(c, np.uint32) for c in rows["counts"]]))
        ends = np.cumsum(sizes)
        out = rows[["slice", "block"]].assign(width=found.shape[1], wide=found.dtype.itemsize == 8, items=sizes, answer=[
            pa.compress(_planes(found[end - size:end].reshape(-1)), codec="zstd", asbytes=True)
            for size, end in zip(sizes, ends, strict=True)])
        for name in totals:
            out[name] = [sums[name], *[0] * (len(out) - 1)]
        return out

    answers = saved(blocks.drop("bytes").mapInArrow(
        send, "slice int, block long, part int, items binary, counts binary")
        .groupBy("slice").applyInPandas(reply, "slice int, block long, width int, wide boolean, items int, answer binary" + ", " * bool(totals) + names))
    sums = answers.agg(F.count("*"), *(F.sum(t).alias(t) for t in totals)).first()
    gathered = answers.groupBy("block").agg(
        F.collect_list(F.struct(F.lit(question).alias("question"), "slice", "width", "wide", "items", "answer")).alias("found"))
    before = [F.col("answers")] if "answers" in blocks.columns else []
    return blocks.join(gathered, "block", "left").withColumn(
        "answers", F.concat(*before, F.coalesce("found", F.array()))).drop("found"), {t: int(sums[t] or 0) for t in totals}


def each_block(blocks: DataFrame, work: Callable[[Block], pa.RecordBatch], schema: str) -> DataFrame:
    """The rows that ``work`` makes of every block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _read(batches):
            yield work(block)

    return blocks.mapInArrow(run, schema)


def summed(items: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each entry, the sums of some weights over all entries of the same item; and which entries are an item's first.

    The sums have 32 bits where all of them fit, and 64 otherwise.
    """
    order = np.argsort(items, kind="stable")
    ranked = items[order]
    new = np.diff(ranked, prepend=ranked[:1] + np.uint64(1)) != 0
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    out = np.empty((len(items), len(weights)), np.uint64)
    for i, weight in enumerate(weights):
        sums = np.add.reduceat(weight[order].astype(np.int64), starts) if len(starts) else np.zeros(0, np.int64)
        out[order, i] = sums[group]
    first = np.zeros(len(items), bool)
    first[order[starts]] = True
    return out if out.max(initial=0) >= 2**32 else out.astype(np.uint32), first
