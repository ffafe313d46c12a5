"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same set are one class from the start, so copies cost nothing more.
MinHash bands then bring together classes that may be similar, and connected bands
form clusters.  Inside a cluster, pairs are compared by their MinHash values a few at a
time: a pair is dropped as soon as, given the matches so far, the probability that its
similarity reaches the threshold falls below a tolerance.  What is left is verified on
the whole shingle sets.

Pairs never become rows: a task counts the links of each class and joins linked classes,
and returns one row for each class it was given.  A large cluster is cut into tiles, and
every two tiles meet in a task of their own.

The chance that the bands miss a pair at the threshold is 0.02 %, and less above it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved
from rillet.llm.components import components, local_roots
from rillet.llm.wordhash import hash_words, mix, runs

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, BAND_ROWS = 16, 4
TOLERANCE = 1e-6
STEP = 16
#: Classes and words in a tile, which bound the memory of a task.
TILE_CLASSES, TILE_WORDS = 1000, 1_000_000

_FACTORS = np.random.default_rng(11).integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pd.Series, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a shorter text is one shingle, an empty one has none."""
    words, counts = hash_words(texts)
    for own in np.split(words, np.cumsum(counts)[:-1]):
        found = np.sort(runs(own, min(size, len(own)))) if len(own) else own
        yield found[np.diff(found, prepend=found[:1] + np.uint64(1)) != 0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set that is not empty."""
    return np.array([(shingles * f).min() for f in _FACTORS]) if len(shingles) > 4000 else \
        (shingles[None, :] * _FACTORS[:, None]).min(axis=1)


def _features(texts: pd.Series) -> pd.DataFrame:
    """Per text: a 128-bit name of its shingle set, its number of shingles, and its bands."""
    rows = []
    for found in shingle_sets(texts):
        if not len(found):
            rows.append((0, 0, 0, []))
            continue
        bands = runs(signature(found), BAND_ROWS)[::BAND_ROWS]
        one, two = mix(found).sum(dtype=np.uint64), mix(found + np.uint64(12345)).sum(dtype=np.uint64)
        rows.append((int(one.view(np.int64)), int(two.view(np.int64)), len(found), bands.view(np.int64)))
    return pd.DataFrame(rows, columns=["one", "two", "shingles", "bands"])


@lru_cache
def least_matches(threshold: float, compared: int, tolerance: float) -> int:
    """Fewest matches among ``compared`` MinHash values that leave a pair in the race.

    With a uniform prior the similarity follows a beta distribution, whose upper tail
    equals a binomial sum.
    """
    tail = 0.0
    for matches in range(compared + 1):
        tail += math.comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if tail >= tolerance:
            return matches
    return compared


def similar_pairs(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray,
                  threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of similar sets, one from ``first`` and one from ``second``; i < j where both are the same."""
    signatures = np.stack([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(flat.max()) + 1, bool)
    lefts, rights = [], []
    for i in first:
        others = second[second > i] if first is second else second
        matches = np.zeros(len(others), np.int64)
        for at in range(0, BANDS * BAND_ROWS, STEP):
            matches += (signatures[others, at:at + STEP] == signatures[i, at:at + STEP]).sum(axis=1)
            alive = matches >= least_matches(threshold, at + STEP, tolerance)
            others, matches = others[alive], matches[alive]
        if not len(others):
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        marked[own] = True
        common = np.fromiter((np.count_nonzero(marked[flat[starts[j]:starts[j] + sizes[j]]]) for j in others),
                             np.int64, len(others))
        marked[own] = False
        linked = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        lefts.append(np.full(len(linked), i))
        rights.append(linked)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *lefts]), np.concatenate([empty, *rights])


def _compare(threshold: float):
    """Links and the smallest connected class, for the classes of one task."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["cluster", "doc", "one"]).drop_duplicates(["doc", "one"]).reset_index(drop=True)
        sets = list(shingle_sets(rows["text"]))
        rows["place"] = np.arange(len(rows))
        out = []
        for _, own in rows.groupby("cluster"):
            at, tile = own["place"].to_numpy(), own["tile"].to_numpy()
            here = np.arange(len(at))
            low, high = own["low"].iloc[0], own["high"].iloc[0]
            first = here[tile == low]
            second = first if low == high else here[tile == high]
            left, right = similar_pairs([sets[i] for i in at], first, second, threshold)
            copies, doc, one = own["copies"].to_numpy(), own["doc"].to_numpy(), own["one"].to_numpy()
            links = np.bincount(left, copies[right], len(at)) + np.bincount(right, copies[left], len(at))
            root = local_roots(len(at), left, right)
            out.append(pd.DataFrame({"doc": doc, "one": one, "links": links.astype(np.int64), "root": doc[root], "root_one": one[root]}))
        return pd.concat(out)

    return compare


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: (id, n_links, component_id, kept).

    ``n_links`` counts the other documents linked directly, copies included.  A component
    is named by its smallest id, and that document is kept.  Texts without words, null
    ones and rows without an id link with nothing and are kept.  Ids are whole numbers.
    An id that is repeated with another text is another document.
    """
    return _verdicts(docs, id_col, text_col, threshold).drop("key")


def _verdicts(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """The rows of ``near_duplicates`` with a hash of the text, ``key``, that tells rows of the same id apart."""
    features = F.pandas_udf(_features, "one long, two long, shingles long, bands array<long>")
    slim = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    rows = saved(slim.select("doc", "key", features("text").alias("f")).select("doc", "key", "f.*"))
    classes = saved(rows.where("shingles > 0 and doc is not null").groupBy("one", "two").agg(
        F.min(F.struct("doc", "key")).alias("first"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"),
        F.first("bands").alias("bands")).select("one", "two", F.col("first.doc").alias("first"), "first.key", "copies", "shingles", "bands"))
    banded = classes.select("first", F.posexplode("bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("first").alias("head"), F.count("*").alias("n")).where("n > 1")
    clusters = components(banded.join(heads, ["band", "value"]).select(F.col("first").alias("a"), F.col("head").alias("b")))
    members = saved(classes.drop("bands").join(clusters, F.col("first") == F.col("node")).select(
        F.col("first").alias("doc"), "key", "one", "copies", "shingles", F.col("component").alias("cluster")))
    sizes = members.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / TILE_CLASSES), F.ceil(F.sum("shingles") / TILE_WORDS)).cast("int").alias("tiles"))
    bins = max(1, math.ceil((members.agg(F.sum("shingles")).first()[0] or 0) / TILE_WORDS))
    tile = F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int")
    tiled = members.join(sizes, "cluster").withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiled = tiled.select("doc", "key", "one", "copies", "cluster", "tile", F.least("tile", "other").alias("low"),
                         F.greatest("tile", "other").alias("high"),
                         F.when(F.col("tiles") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(bins)))
                         .alias("work"), (F.col("tiles") > 1).alias("large"))
    found = saved(tiled.join(slim, ["doc", "key"]).groupBy("large", "work", "low", "high").applyInPandas(
        _compare(threshold), "doc long, one long, links long, root long, root_one long"))
    named = F.struct("doc", "one")
    linked = components(found.select(named.alias("a"), F.struct(F.col("root").alias("doc"), F.col("root_one").alias("one")).alias("b")))
    links = found.groupBy(named.alias("linked")).agg(F.sum("links").alias("links"))
    verdict = classes.select("one", "two", F.struct(F.col("first").alias("doc"), "one").alias("class"), "copies") \
        .join(links, F.col("class") == F.col("linked"), "left") \
        .join(linked, F.col("class") == F.col("node"), "left") \
        .select("one", "two", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "class").alias("component"))
    alone = (F.col("shingles") == 0) | F.col("doc").isNull()
    return rows.drop("bands").join(verdict, ["one", "two"], "left").select(
        F.col("doc").alias(id_col), F.when(alone, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("doc")).otherwise(F.col("component.doc")).alias("component_id"),
        (alone | (named == F.col("component"))).alias("kept"), "key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that are linked, directly or not, with one of a smaller id."""
    dropped = _verdicts(docs, id_col, text_col, THRESHOLD).where("not kept").select(
        F.col(id_col).alias("__dropped"), F.col("key").alias("__text")).distinct()
    return docs.join(dropped, (docs[id_col] == F.col("__dropped")) & (F.xxhash64(docs[text_col]) == F.col("__text")), "left_anti")
