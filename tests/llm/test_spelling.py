"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.llm import spelling

COLUMNS = "word string, form string"


def distance_is_one(a, b):
    """Whether some single change makes ``a`` into ``b``, by trying them all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def made_up_words():
    """Invented words: common ones, misspellings of them, words that share a beginning, and odd ones."""
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choice("abcdeé") for _ in range(n))
    common = [letters(draw.randint(6, 12)) for _ in range(20)] + ["shared" + letters(5) for _ in range(60)]
    rows = [w for w in common for _ in range(draw.choice([2, 5, 40, 400]))]
    for word in common * 3:
        at = draw.randrange(len(word))
        rows += [draw.choice([word[:at] + word[at + 1:], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1:]])] * draw.randint(1, 4)
    chain = ["variant" + "a" * n for n in range(1, 4)]
    return rows + [w for w, n in zip(chain, (2, 20, 200), strict=True) for _ in range(n)] + [None, "", "aaaaaaaa", "aaaaaaaa", "aaaaaaa", "aaaaaaa"]


def plainly(rows, at_least=7, occurrences=2, ratio=10):
    n = {w: c for w, c in Counter(w for w in rows if w is not None).items() if len(w) >= at_least and c >= occurrences}
    near = {w: [v for v in n if v != w and abs(len(v) - len(w)) < 2 and distance_is_one(v, w)] for w in n}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda v: (-n[v], v), default=None)
        forms[word] = best if best and n[best] >= ratio * n[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n[w], len(near[w]), n.get(forms[w])) for w in n}


def test_variants_are_those_of_all_pairs(spark):
    rows = made_up_words()
    frame = spark.createDataFrame([(w, "other") for w in rows], COLUMNS)
    found = spelling.spelling_variants(frame, F.col("word")).collect()
    want = plainly(rows)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert any(form and root != form for _, form, root, *_ in want), "some chain of forms must have two steps"


@pytest.mark.parametrize("most_alike", [1, 5, 10_000])
def test_halving_large_groups_loses_no_pair(spark, most_alike):
    words = sorted({w for w in made_up_words() if w is not None})
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = {(r.word, r.near) for r in spelling.near_words(frame, most_alike).collect()}
    assert found == {(a, b) for a in words for b in words if a != b and abs(len(a) - len(b)) < 2 and distance_is_one(a, b)}


def test_no_words(spark):
    frame = spark.createDataFrame([], COLUMNS)
    assert spelling.spelling_variants(frame, F.col("word")).collect() == []


def test_runs_of_letters(spark):
    texts = spark.createDataFrame([("ÀB×c÷ d1ĀefG漢",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()] == [["Àb×c÷", "d", "efg"], [], []]
    assert [r[0] for r in texts.select(spelling.letter_runs(F.col("text"), 3)).collect()] == [["Àb×c÷", "efg"], [], []]
