"""Scores of texts under a bigram model with deleted interpolation.

The probability of a word after another mixes three estimates: the relative frequency of
the pair, that of the word, and an even share of the vocabulary with one unknown word in
it.  The weights depend on how frequent the first word is, in buckets that double in
size.  They are learned by expectation-maximisation on a part of the training texts that
is deleted from the counts meanwhile.

Counts cover all training texts.  A text ends with one end token, which is also what the
first word of a text follows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.blocks import Block, ask, each_block, make_blocks, summed
from rillet.llm.wordhash import hash_words, mix

#: Parts of the corpus: counted, deleted from the counts to learn the weights, and only scored.
COUNTED, DELETED, SCORED = 0, 1, 2
END = np.uint64(1)
BUCKETS = 40
#: Steps per doubling in which estimates are told apart while weights are learned.
STEPS = 16


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of a block and the number of tokens of each text."""
    words, counts = hash_words(block.texts, fold_case=True)
    return np.insert(words, np.cumsum(counts), END), counts + 1


def _items(tokens: np.ndarray) -> np.ndarray:
    """A number for each token, even, and for each token with the one before it, odd."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    one = np.uint64(1)
    return np.concatenate([mix(tokens) & ~one, mix(mix(before) * np.uint64(3) + tokens) | one])


def _count(items: np.ndarray, parts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, dict[str, int]]:
    """Counts of each item in the counted and in the deleted part."""
    found, first = summed(items, [np.where(parts == p, counts, 0) for p in (COUNTED, DELETED)])
    words = found[first & (items & np.uint64(1) == 0)].astype(np.int64)
    return found, {"counted_tokens": int(words[:, 0].sum()), "counted_types": int(np.count_nonzero(words[:, 0])),
                   "tokens": int(words.sum()), "types": int(np.count_nonzero(words.sum(axis=1)))}


def _estimates(block: Block, parts: slice) -> tuple[np.ndarray, ...]:
    """Per token: its count, the count of the token before it and that of both together; tokens of each text."""
    tokens, sizes = _tokens(block)
    _, place = np.unique(_items(tokens), return_inverse=True)
    counts = block.answers[0][:, parts].sum(axis=1, dtype=np.int64)[place]
    word, pair = np.split(counts, 2)
    # The context of a text's first word is an end token, as often as there are texts.
    ends = np.cumsum(sizes) - 1
    return word, np.concatenate([word[ends[-1:]], word[:-1]]), pair, sizes


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one more for each doubling of its count."""
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket, for ``n`` tokens at each row of ``estimates``, by expectation-maximisation.

    A bucket starts with one token's worth of each estimate, which also decides where no
    token was seen.  Nothing is given to pairs after an unseen context.
    """
    weights = np.full((BUCKETS, estimates.shape[1]), 1 / estimates.shape[1])
    for _ in range(rounds):
        share = weights[bucket] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        weights = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 1.0
        weights[0, 0] = 0.0
        weights /= weights.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of the rows (id, text, part): base-10 logarithms over all tokens of each whole text.

    Returns (id, part, n_tokens, n_known, train_tokens, base_score, score).  ``base_score`` is that of
    single words with one added to each count.  A null text is an empty one, of one end token.
    """
    kind = docs.schema["id"].dataType.simpleString()
    blocks, sums = ask(make_blocks(docs), lambda b: _items(_tokens(b)[0]), _count,
                       ["counted_tokens", "counted_types", "tokens", "types"])

    def observe(block: Block) -> pa.RecordBatch:
        word, context, pair, _ = _estimates(block, slice(0, 1))
        logs = [np.round(STEPS * np.log2(np.maximum(x, 1e-12))).astype(np.int64)
                for x in (pair / np.maximum(context, 1), word / max(1, sums["counted_tokens"]))]
        cells, n = np.unique(np.stack([_bucket(context), *logs]), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([*map(pa.array, cells.astype(np.int64)), pa.array(n)], ["bucket", "pair", "word", "n"])

    cells = each_block(blocks.where(F.col("part") == DELETED), observe, "bucket long, pair long, word long, n long") \
        .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas().sort_values(["bucket", "pair", "word"])
    even = np.full(len(cells), 1 / (sums["counted_types"] + 1))
    weights = learn_weights(cells["bucket"].to_numpy(np.int64), np.stack(
        [2.0 ** (cells["pair"].to_numpy(float) / STEPS), 2.0 ** (cells["word"].to_numpy(float) / STEPS), even], axis=1),
        cells["n"].to_numpy(float))
    total, types = sums["tokens"], sums["types"]

    def score(block: Block) -> pa.RecordBatch:
        word, context, pair, sizes = _estimates(block, slice(0, 2))
        mixed = weights[_bucket(context)]
        chance = mixed[:, 0] * pair / np.maximum(context, 1) + mixed[:, 1] * word / max(1, total) + mixed[:, 2] / (types + 1)
        starts = np.cumsum(sizes) - sizes
        per_text = [np.add.reduceat(x, starts) for x in (
            (word > 0).astype(np.int64), np.log10((word + 1) / (total + types + 1)), np.log10(chance))]
        return pa.RecordBatch.from_arrays(
            [pa.array(block.ids), pa.array([block.part] * len(sizes), pa.int32()), pa.array(sizes), pa.array(per_text[0]),
             pa.array([total] * len(sizes), pa.int64()), pa.array(per_text[1]), pa.array(per_text[2])],
            ["id", "part", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return each_block(blocks, score, f"id {kind}, part int, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double")
