"""Toxicity by two class-conditional Kneser-Ney models.

Both classes get an interpolated Kneser-Ney model over the letters of words, so that
a rare or inflected expression is judged by its stem.  Where a class has not seen a
letter after some context, both fall back on the same shared counts of the shorter
context, and rare expressions count for neither side.  A run of letters that is shorter
than the longest counts once for each letter it has followed, as Kneser-Ney smoothing asks.

A text is judged by two comparisons over its distinct words.  One is the difference of its
log-likelihoods under both models, divided by the number of words.  The other adds up only what is
beyond a margin in favour of the toxic model, divided by the square root of that number,
since a few toxic words make a long text toxic.  A logistic curve fitted on labelled texts
that the models have not seen turns both into a probability.

The models are fitted on a bounded sample of the labelled rows, ``SAMPLE_DOCS`` of
them chosen by a hash of their ids, and hold one entry for each distinct run of at
most ``ORDER`` letters in it; this bounds what is sent to the tasks.  Every whole text
is scored where it lies: nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.wordhash import mix

SAMPLE_DOCS = 10_000
ORDER = 5
DISCOUNT = 2.0
MARGIN = 2.0
#: Word scores that a task remembers before it starts afresh; results don't depend on it.
REMEMBERED = 400_000
#: Texts whose words are looked up at once.
TOGETHER = 200


def distinct_words(text: str | None) -> set[bytes]:
    """The words of a text in lower case (A-Z only), each once."""
    return set((text or "").encode("utf-8", "replace").lower().split())


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words behind ``ORDER`` marks each, the places of true letters, and their words."""
    padded = [" " * ORDER + w.decode("utf-8", "replace") + "\n" for w in words]
    flat = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    word = np.repeat(np.arange(len(padded)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(place >= ORDER)
    return flat, at, word[at]


def _grams(flat: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the last 0, 1, 2 ... letters that end at each place."""
    out = np.ones(len(at), np.uint64)
    for back in range(ORDER + 1):
        yield out
        out = mix(out * np.uint64(31) + flat[at - back])


def _row(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each wanted key and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    row = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return row, keys[row] == wanted


def _summed(grams: np.ndarray, pasts: np.ndarray, shorter: np.ndarray, begins: np.ndarray,
            counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each gram once, with its context, the gram without its first letter, whether it begins before its word,
    and its counts by class."""
    keys, first, of = np.unique(grams, return_index=True, return_inverse=True)
    return keys, pasts[first], shorter[first], begins[first], np.stack([np.bincount(of, c, len(keys)) for c in counts])


def _with_shared(seen: np.ndarray) -> np.ndarray:
    """The counts of both classes and their sum."""
    return np.concatenate([seen, seen.sum(axis=0)[None]])


def count_letters(words: list[bytes], counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of 1, 2, 3 ... letters in some words, as ``_summed`` gives them; ``counts`` holds how many ordinary and how many toxic texts each word stands for.
    """
    flat, at, word = _letters(words)
    counts, grams, pasts = counts[:, word], list(_grams(flat, at)), list(_grams(flat, at - 1))
    for n in range(ORDER):
        yield _summed(grams[n + 1], pasts[n], grams[n], flat[at - n] == ord(" "), counts)


@dataclass
class LetterModels:
    """Kneser-Ney probabilities of an ordinary, a toxic and a shared model, in this order."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    letters: int = 1

    @classmethod
    def fit(cls, tables: list[tuple[np.ndarray, ...]]) -> LetterModels:
        """Models from the counts of ``count_letters``, for runs of 1, 2, 3 ... letters."""
        out = cls()
        keys, before = np.ones(1, np.uint64), None
        for n, (grams, pasts, shorter, begins, seen) in enumerate(tables):
            if before is None:
                out.letters = len(grams) + 1
                before = np.full(1, 1.0 / out.letters)
            contexts, above = np.unique(pasts, return_inverse=True)
            seen = _with_shared(seen)
            if n + 1 < len(tables):  # only marks come before a run that begins before its word, so its count stays
                longer, follows = _with_shared(tables[n + 1][4]), np.searchsorted(grams, tables[n + 1][2])
                seen = np.where(begins, seen, np.stack([np.bincount(follows, own > 0, len(grams)) for own in longer]))
            cut = np.minimum(seen, DISCOUNT)
            total = np.stack([np.bincount(above, s, len(contexts)) for s in seen])
            spare = np.stack([np.bincount(above, s, len(contexts)) for s in cut])
            share = np.where(total > 0, spare / np.maximum(total, 1), 1.0)
            level = (seen - cut) / np.maximum(total[:, above], 1) + share[:, above] * before[np.searchsorted(keys, shorter)]
            out.levels.append((grams, level, contexts, share))
            keys, before = grams, level[2]
        return out

    def log_ratios(self, words: list[bytes]) -> np.ndarray:
        """Per word, the log of its probability in the toxic model over that in the ordinary one."""
        if not words or not self.levels:
            return np.zeros(len(words))
        flat, at, word = _letters(words)
        chance = np.full((3, len(at)), 1.0 / self.letters)
        for table, ends, pasts in zip(self.levels, islice(_grams(flat, at), 1, None), _grams(flat, at - 1),
                                      strict=False):
            grams, level, contexts, share = table
            row, known = _row(grams, ends)
            rare = np.flatnonzero(~known)
            context, met = _row(contexts, pasts[rare])
            lower = np.where(met, share[:, context], 1.0) * chance[2, rare]
            chance = level[:, row]
            chance[:, rare] = lower
        return np.bincount(word, np.log(chance[1] / chance[0]), len(words))


@dataclass
class ToxicityModel:
    """Letter models with the logistic curve that turns their verdict into a probability."""

    letters: LetterModels
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = -30.0

    def evidence(self, texts: Iterable[str | None]) -> np.ndarray:
        """Both comparisons for each text, in a row of its own; 0 for an empty one."""
        known: dict[bytes, float] = {}
        out, texts = [], iter(texts)
        while waiting := list(map(distinct_words, islice(texts, TOGETHER))):
            fresh = list(set().union(*waiting).difference(known))
            known.update(zip(fresh, self.letters.log_ratios(fresh).tolist(), strict=True))
            for words in waiting:
                ratios, size = [known[w] for w in words], max(1, len(words))
                beyond = math.fsum(x - MARGIN for x in ratios if x > MARGIN)
                out.append((math.log1p(beyond / size**0.5), math.fsum(ratios) / size))
            if len(known) > REMEMBERED:
                known.clear()
        return np.array(out).reshape(-1, 2)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1.0 / (1.0 + np.exp(-np.clip(self.offset + self.evidence(texts) @ self.slopes, -700, 700)))


def _logistic(evidence: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slopes and offset of a lightly regularised logistic curve, by Newton's method."""
    design = np.column_stack([evidence, np.ones(len(evidence))]).T
    weights, light = np.zeros(len(design)), 1e-2 * np.eye(len(design))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(weights @ design, -30, 30)))
        slope = design @ (chance - label) + light @ weights
        weights = weights - np.linalg.solve((design * chance * (1 - chance)) @ design.T + light, slope)
    return weights


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """A model from rows of (id, text, label), of which at most ``sample_docs`` are used.

    Rows without a label are left out.  Without labels, every text gets a score near 0.
    A fifth of the sample is kept from the letter models and fits the logistic curve.
    """
    spark = labelled.sparkSession
    draw = F.xxhash64(F.lit(5), "id")
    chosen = labelled.where("label is not null").select("id", draw.alias("draw"), "label") \
        .orderBy("draw", "id", "label").limit(sample_docs).toArrow().to_pandas()
    if not len(chosen):
        return ToxicityModel(LetterModels())
    last = int(chosen["draw"].iloc[-1])
    sample = labelled.where("label is not null").where(draw <= last)
    held = F.pmod(F.xxhash64(F.lit(6), "id"), F.lit(5)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TOGETHER):
                some = batch.iloc[start:start + TOGETHER]
                words = [distinct_words(t) for t in some["text"]]
                toxic = np.repeat(some["label"].to_numpy() == 1, [len(w) for w in words])
                if len(toxic):
                    tables = count_letters([w for own in words for w in own], np.stack([~toxic, toxic]).astype(float))
                    for n, (grams, pasts, shorter, begins, seen) in enumerate(tables):
                        yield pd.DataFrame({"n": n, "gram": grams.view(np.int64), "past": pasts.view(np.int64),
                                            "shorter": shorter.view(np.int64), "begins": begins, "ordinary": seen[0], "toxic": seen[1]})

    counted = sample.where(~held).select("text", "label").mapInPandas(
        count, "n int, gram long, past long, shorter long, begins boolean, ordinary double, toxic double").groupBy("n", "gram").agg(
        F.first("past").alias("past"), F.first("shorter").alias("shorter"), F.first("begins").alias("begins"), F.sum("ordinary").alias("ordinary"),
        F.sum("toxic").alias("toxic")).toArrow()
    columns = {name: counted[name].to_numpy() for name in counted.column_names}
    keys = {name: columns[name].view(np.uint64) for name in ("gram", "past", "shorter")}
    order = np.lexsort((keys["gram"], columns["n"]))
    levels = np.split(order, np.searchsorted(columns["n"][order], range(1, ORDER))) if len(order) else []
    letters = LetterModels.fit([(*(keys[k][i] for k in keys), columns["begins"][i], np.stack([columns["ordinary"][i], columns["toxic"][i]]))
                                for i in levels])
    model = ToxicityModel(letters)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("beyond double, mean double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.evidence(texts), columns=["beyond", "mean"])

    columns = ["beyond", "mean", "label"]
    seen = sample.where(held).select(evidence("text").alias("x"), "label").select("x.*", "label").toArrow().to_pandas().sort_values(columns)
    if len(seen):
        *slopes, model.offset = _logistic(seen[columns[:2]].to_numpy(), seen["label"].to_numpy(float)).tolist()
        model.slopes = tuple(slopes)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """A column for ``docs``: the probability that each whole text is toxic.  Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.scores(batch))

    return score(text)
