"""Near duplicates among embedding vectors: all pairs whose cosine reaches a threshold.

Vectors are turned so that their leading dimensions carry most of the variance.  Two unit
vectors with a high cosine are close in every dimension, so space is cut into cells along
the leading ones, and a vector is compared with those of its own cell and of the others
that lie within reach.  Cells are cut into tiles of bounded size, and every two tiles meet
in a task of their own, however many vectors are within reach of each other.  There, the
leading dimensions of pairs are added up first.  What the rest can still add is bounded by
the product of the norms that are left, and a pair is given up once that cannot reach the
threshold.

Where vectors are spread evenly in all directions, nearly all cells are within reach.  Cells
are then made larger, up to the bound, so that vectors are copied less often.

Axes and cells are fitted on a bounded sample of ``SAMPLE_ROWS`` vectors.  They only decide
how much work is saved: every vector is indexed and no link is lost.  Equal vectors are
compared once, however many there are, and pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.llm.components import components, local_roots
from rillet.llm.wordhash import mix

SAMPLE_ROWS = 20_000
CELL_ROWS = 4000
MAX_CELLS = 1024
LEADING = (8, 16, 32)
#: Numbers in the vectors of a tile, which bound the memory of a task.
TILE_NUMBERS = 3_000_000
#: Cells are made larger while vectors are copied more often than this.
COPIES = 8
#: Pairs that are compared at a time, and rows that are dealt at a time.
PAIRS = 2_000_000
DEALT = 50_000
SLACK = 1e-6


def _unit(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors packed as single-precision bytes, at length 1 in double precision."""
    found = np.frombuffer(b"".join(rows), np.float32).reshape(-1, width).astype(np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cells(points: np.ndarray, wanted: int) -> np.ndarray:
    """Boxes (low, high per leading dimension) that cover space, with about as many points in each."""
    done, open_ = [], [(np.full((2, points.shape[1]), [[-np.inf], [np.inf]]), points)]
    while open_ and len(done) + len(open_) < wanted:
        open_.sort(key=lambda c: len(c[1]))
        box, own = open_.pop()
        axis = int(np.argmax(own.std(axis=0))) if len(own) > 1 else 0
        middle = float(np.median(own[:, axis])) if len(own) else 0.0
        left = own[:, axis] < middle
        if not left.any():
            done.append(box)
            continue
        low, high = box.copy(), box.copy()
        low[1, axis] = high[0, axis] = middle
        open_ += [(low, own[left]), (high, own[~left])]
    return np.stack(done + [box for box, _ in open_])


def _away(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Squared distances of points from boxes."""
    away = np.zeros((len(points), len(boxes)))
    for axis in range(points.shape[1]):
        x, low, high = points[:, axis, None], boxes[:, 0, axis], boxes[:, 1, axis]
        away += np.maximum(0, np.maximum(low - x, x - high)) ** 2
    return away


def _home(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The place of the box that each point is in."""
    inside = np.ones((len(points), len(boxes)), bool)
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        inside &= (x >= boxes[:, 0, axis]) & (x < boxes[:, 1, axis])
    return inside.argmax(axis=1)


def _products(left: np.ndarray, i: np.ndarray, right: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Scalar products of the pairs (left[i], right[j]), a bounded number at a time."""
    step = max(1, PAIRS // left.shape[1])
    return np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", left[i[at:at + step]], right[j[at:at + step]])
                                          for at in range(0, len(i), step))])


def linked_pairs(home: np.ndarray, others: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of pairs of unit vectors whose cosine reaches the threshold, leading dimensions first.

    They come in pieces, since in a dense group nearly all pairs are linked.
    """
    width = home.shape[1]
    steps = [k for k in LEADING if k < width] + [width]
    left = [np.sqrt(np.maximum(0, 1 - np.cumsum(x * x, axis=1)))[:, [k - 1 for k in steps]] for x in (home, others)]
    rows = max(1, PAIRS // max(1, len(others)))
    for start in range(0, len(home), rows):
        own, rest = home[start:start + rows], left[0][start:start + rows]
        sums = own[:, :steps[0]] @ others[:, :steps[0]].T
        i, j = np.nonzero(sums + np.outer(rest[:, 0], left[1][:, 0]) >= threshold - SLACK)
        sums = sums[i, j]
        for at, (low, k) in enumerate(zip(steps, steps[1:], strict=False), 1):
            sums = sums + _products(own[:, low:k], i, others[:, low:k], j)
            alive = sums + rest[i, at] * left[1][j, at] >= threshold - SLACK
            i, j, sums = i[alive], j[alive], sums[alive]
        yield i + start, j


def _compare(axes: np.ndarray, threshold: float):
    """Links and the smallest connected vector, for the vectors of two tiles or of one."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids, copies, tile = (group[c].to_numpy() for c in ("id", "copies", "tile"))
        low, high = group["low"].iloc[0], group["high"].iloc[0]
        plain = _unit(group["v"], len(axes))
        first, second = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in linked_pairs(plain[first] @ axes, plain[second] @ axes, threshold):
            i, j = first[i], second[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            true = _products(plain, i, plain, j) >= threshold
            i, j = i[true], j[true]
            links += (np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))).astype(np.int64)
            apart = root[i] != root[j]
            if apart.any():
                root = local_roots(len(ids), root[i[apart]], root[j[apart]])[root]
        return pd.DataFrame({"id": ids, "links": links, "root": ids[root]})[links > 0]

    return compare


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = 0.95) -> DataFrame:
    """One row per vector: (id, n_links, component_id, kept).

    ``n_links`` counts the other vectors linked directly, and a component is named by its
    smallest id, whose vector is kept.  Vectors that are null, zero, or hold null or
    non-finite numbers, and rows without an id, link with nothing and are kept.  A shorter
    vector is filled up with zeros.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    filled = F.concat("v", F.array_repeat(F.lit(0.0).cast("float"), F.lit(max(0, width)) - F.size("v")))
    whole = F.coalesce(fine, F.lit(False)) & F.col("id").isNotNull()

    @F.pandas_udf("binary")
    def packed(values: pd.Series) -> pd.Series:
        # Adding zero turns -0.0, which equals 0.0 but has other bytes, into 0.0.
        return pd.Series([(np.asarray(v, np.float32) + np.float32(0)).tobytes() for v in values])

    classes = saved(rows.where(whole).groupBy(filled.alias("v")).agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                    .select("id", "copies", packed("v").alias("v")))
    n = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).toArrow().to_pandas()
    links = classes.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).limit(0)
    if n:
        points = _unit(sample["v"], width)
        axes = np.linalg.eigh(points.T @ points)[1][:, ::-1]
        lead = min(LEADING[0], width)
        reach = 2 - 2 * threshold + SLACK
        most = max(1, TILE_NUMBERS // width)
        wanted = min(MAX_CELLS, math.ceil(n / min(CELL_ROWS, most)))
        boxes = _cells((points @ axes)[:, :lead], wanted)
        while n <= most * (wanted // 2) and (_away((points[:1000] @ axes)[:, :lead], boxes) <= reach).sum(axis=1).mean() > COPIES:
            wanted //= 2
            boxes = _cells((points @ axes)[:, :lead], wanted)

        def homes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 1000):
                    yield pd.DataFrame({"cell": _home((_unit(batch["v"][at:at + 1000], width) @ axes)[:, :lead], boxes)})

        sizes = np.zeros(len(boxes), np.int64)
        for cell, size in classes.select("v").mapInPandas(homes, "cell int").groupBy("cell").count().collect():
            sizes[cell] = size
        parts = np.maximum(1, -(-sizes // min(most, 2 * math.ceil(n / len(boxes)))))
        cells, starts = np.repeat(np.arange(len(boxes)), parts), np.cumsum(parts) - parts

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            step = max(1, DEALT // len(cells))
            for batch in batches:
                for start in range(0, len(batch), step):
                    rows = batch[start:start + step]
                    at = (_unit(rows["v"], width) @ axes)[:, :lead]
                    home = _home(at, boxes)
                    tile = starts[home] + (mix(rows["id"].to_numpy().astype(np.uint64)) % parts[home].astype(np.uint64)).astype(np.int64)
                    row, other = np.nonzero((_away(at, boxes) <= reach)[:, cells])
                    yield rows.iloc[row].assign(tile=tile[row], low=np.minimum(tile[row], other), high=np.maximum(tile[row], other))

        dealt = classes.mapInPandas(deal, "id long, copies long, v binary, tile int, low int, high int")
        found = dealt.groupBy("low", "high").applyInPandas(_compare(axes, threshold), "id long, links long, root long")
        links = saved(found)
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    verdict = links.groupBy("id").agg(F.sum("links").alias("links")).join(joined, F.col("id") == F.col("node"), "left") \
        .select(F.col("id").alias("first"), "links", "component")
    named = classes.select(F.col("id").alias("first"), "copies", "v").join(verdict, "first", "left")
    keyed = rows.select("id", whole.alias("whole"), F.when(whole, packed(F.when(whole, filled).otherwise(F.array().cast("array<float>")))).alias("v"))
    found = keyed.join(named, "v", "left")
    linked = F.coalesce(F.col("component"), F.col("first"), F.col("id"))
    return found.select(F.col("id").alias(id_col),
                        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
                        linked.alias("component_id"), F.col("id").eqNullSafe(linked).alias("kept"))
