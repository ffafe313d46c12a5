"""Packing documents into training sequences of fixed length by best fit, with conflicts.

Documents longer than a sequence are cut into pieces.  Pieces go, longest first, into
the open sequence with the least room that still takes them.  A sequence carries two
bitmaps: the duplicate clusters in it, of which none may come twice, and the source
slots in it.  A source has as many slots as it needs to fit twice its share into every
sequence, so that sequences are mixed without starving a large source.  If the tightest
sequence conflicts, the search goes on to the next one with as much or more room, until
one is compatible or a new one is opened.

Pieces are dealt by hash into shards of ``SHARD_PIECES``, each packed by itself; a shard
holds numbers only, never texts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved

SHARD_PIECES = 20_000


def _bits(room: int, free: int):
    """Set bits of ``free`` from ``room`` upwards."""
    free >>= room
    while free:
        step = (free & -free).bit_length() - 1
        room += step
        yield room
        free >>= step + 1
        room += 1


def best_fit(sizes: list[int], clusters: list, sources: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) for each piece; pieces come longest first, equal ones of a cluster in a row."""
    repeated = {c: 1 << i for i, (c, n) in enumerate(Counter(c for c in clusters if c is not None).items()) if n > 1}
    per_bin = capacity * len(sizes) / max(1, sum(sizes))
    slots = {s: max(1, math.ceil(2 * per_bin * n / len(sizes))) for s, n in Counter(sources).items()}
    first_slot, total = {}, 0
    for source, n in slots.items():
        first_slot[source], total = total, total + n
    turn: dict = defaultdict(int)
    rooms, held, slotted = [], [], []  # per bin: room left, cluster bitmap, source bitmap
    by_room: dict[int, dict[int, None]] = defaultdict(dict)
    free = 0  # bit r is set while a bin with room r is open
    out, run, reached = [], None, {}
    for size, cluster, source in zip(sizes, clusters, sources, strict=True):
        slot = first_slot[source] + turn[source] % slots[source]
        turn[source] += 1
        mark, place = repeated.get(cluster, 0), 1 << slot
        if (size, cluster) != run:
            run, reached = (size, cluster), {}
        # Since the last equal piece of this cluster and slot, only bins that got the cluster have changed.
        start = reached.get(slot, size) if mark else size
        chosen = next((b for room in _bits(start, free) for b in by_room[room]
                       if not held[b] & mark and not slotted[b] & place), None) if start <= capacity else None
        if chosen is None:
            chosen, room = len(rooms), capacity
            rooms.append(capacity)
            held.append(0)
            slotted.append(0)
            reached[slot] = capacity + 1
        else:
            room = reached[slot] = rooms[chosen]
            del by_room[room][chosen]
            if not by_room[room]:
                free &= ~(1 << room)
        out.append((chosen, capacity - room))
        rooms[chosen] = left = room - size
        held[chosen] |= mark
        slotted[chosen] |= place
        if left:
            by_room[left][chosen] = None
            free |= 1 << left
    return out


def pack(docs: DataFrame, doc_id: Column, size: Column, source: Column, cluster: Column,
         capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes: (doc_id, start, length, bin, offset).

    ``start`` and ``offset`` count tokens in the document and in the sequence.  A document
    without tokens is one piece of length 0 without a sequence.  Rows that repeat a document
    are packed as often as they come; a null cluster conflicts with nothing.
    """
    whole = docs.select(doc_id.alias("doc_id"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                        source.alias("source"), cluster.alias("cluster"))
    pieces = saved(whole.withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(size - 1, 0L), {capacity}L)")))
                   .withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(capacity))).drop("size"))
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "cluster", "doc_id", "start"], ascending=[False, True, True, True])
        lists = [[None if pd.isna(v) else v for v in rows[c]] for c in ("cluster", "source")]
        found = best_fit(rows["length"].tolist(), *lists, capacity)
        rows["bin"] = [int(rows["shard"].iloc[0]) * 2**32 + b for b, _ in found]
        rows["offset"] = [o for _, o in found]
        return rows[["doc_id", "start", "length", "bin", "offset"]]

    packed = pieces.where("length > 0").withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "cluster"), F.lit(shards))) \
        .groupBy("shard").applyInPandas(pack_shard, f"doc_id {kind}, start long, length long, bin long, offset long")
    none = F.lit(None).cast("long")
    return packed.unionByName(pieces.where("length = 0").select("doc_id", "start", F.col("length").cast("long"),
                                                                none.alias("bin"), none.alias("offset")))
