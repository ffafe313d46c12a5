"""Removal of passages that occur more than once in a corpus.

Seeds come from winnowing: of the short word runs in every stretch as long as the shortest
repeat that counts, the one with the smallest hash is its anchor.  Equal stretches have
equal anchors, so only stretches whose anchor occurs again somewhere can be repeats.  These
are counted over the corpus as wholes, and those that occur again are kept.  Overlapping
ones make up the maximal repeats, and their words are removed, every occurrence of them.

Occurrences are compared by counting them, so a passage that a third of all documents share
costs no more than any other.  Equality is that of 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.blocks import Block, ask, each_block, make_blocks, summed
from rillet.llm.wordhash import hash_words, runs

MIN_WORDS = 35
SEED_WORDS = 12


def _anchored(block: Block, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each stretch of ``length`` words inside one text: its place in the block and its anchor's hash and place."""
    words, counts = hash_words(block.texts)
    ends = np.repeat(np.cumsum(counts), counts)
    seeds, span = runs(words, seed), length - seed + 1
    if len(seeds) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    least, offset = seeds[:len(seeds) - span + 1].copy(), np.zeros(len(seeds) - span + 1, np.int64)
    for step in range(1, span):
        other = seeds[step:step + len(least)]
        lower = other < least
        least[lower], offset[lower] = other[lower], step
    starts = np.arange(len(least))
    inside = starts + length <= ends[:len(starts)]
    return starts[inside], least[inside], (starts + offset)[inside]


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct numbers, in the order of a block's answers."""
    ranked = np.sort(hashes)
    return ranked[np.diff(ranked, prepend=ranked[:1] + np.uint64(1)) != 0]


def _again(items: np.ndarray, parts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, int]]:
    """1 for items that occur more than once."""
    found, _ = summed(items, [counts])
    return (found > 1).astype(np.uint32), {}


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Texts of the rows (id, text) without the passages of ``min_words`` words or more that occur again.

    Returns (id, n_words, n_removed, text), the words left being joined by one space.  All
    repeats are judged on the texts as given, within one text too, and removed wherever they
    are.  A null text has no words.
    """
    kind = docs.schema["id"].dataType.simpleString()
    texts = make_blocks(docs.select("id", "text", F.lit(0).alias("part")))

    def anchors(block: Block) -> np.ndarray:
        _, hashes, places = _anchored(block, min_words, seed_words)
        return hashes[np.unique(places, return_index=True)[1]]

    def extended(block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the stretches whose anchors occur again."""
        starts, hashes, _ = _anchored(block, min_words, seed_words)
        if not len(starts):
            return starts, hashes
        again = starts[block.answers[0][np.searchsorted(_distinct(hashes), hashes), 0] > 0]
        return again, runs(hash_words(block.texts)[0], min_words)[again]

    def cut(block: Block) -> pa.RecordBatch:
        places, hashes = extended(block)
        if len(places):
            places = places[block.answers[1][np.searchsorted(_distinct(hashes), hashes), 0] > 0]
        words = [text.encode().split() for text in block.texts]
        ends = np.cumsum([0, *map(len, words)])
        opened, closed = (np.bincount(p, minlength=ends[-1] + 1) for p in (places, places + min_words))
        gone = np.cumsum(opened - closed)[:-1] > 0
        kept = [own if not (cut := gone[a:b]).any() else [w for w, c in zip(own, cut.tolist(), strict=True) if not c]
                for own, a, b in zip(words, ends, ends[1:], strict=False)]
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids), pa.array(np.diff(ends)), pa.array([len(w) - len(k) for w, k in zip(words, kept, strict=True)], pa.int64()),
             pa.array([b" ".join(k).decode() for k in kept])], ["id", "n_words", "n_removed", "text"])

    seeded, _ = ask(texts, anchors, _again, [])
    compared, _ = ask(seeded, lambda b: extended(b)[1], _again, [], question=1)
    return each_block(compared, cut, f"id {kind}, n_words long, n_removed long, text string")
