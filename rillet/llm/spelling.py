"""Spelling variants: words that differ by one letter, grouped under the commonest of them.

Two words are near if one inserted, deleted or replaced letter makes one into the other.
Such words agree in their first or in their last letters, up to half of the shorter word, so
only words with an equal half are compared.  A half that too many words share is halved
again on what is left of them, until no group is large; no pair is lost by it.

Within a group, words are arranged in a trie by how many letters they have of the first
letter group, the second, and so on.  A near word has at most one letter more in one letter
group and one letter fewer in one, so a search goes down the trie with one surplus and one
deficit to spend, and compares letters only with the words it arrives at.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved

#: Basic Latin and Latin-1 letters, with the two signs that lie among them.
LETTERS = "A-Za-zÀ-ÿ"
#: Number of letter groups; a letter belongs to the one that its code point leaves as a remainder.
LETTER_GROUPS = 6
#: Words with an equal half before it is halved again.
MOST_ALIKE = 10_000
#: Rows that one task searches at a time, about.
TASK_ROWS = 50_000


def letter_runs(text: Column, at_least: int = 1) -> Column:
    """All maximal runs of at least so many letters in a text, with A-Z in lower case; null counts as empty."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{LETTERS}]{{{at_least},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.transform(runs, lambda run: F.translate(run, capitals, capitals.lower()))


def one_edit(a: str, b: str) -> bool:
    """Whether two different words are one inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class LetterCountTrie:
    """Words by the numbers of letters that they have of each letter group."""

    def __init__(self):
        self.root: dict = {}

    @staticmethod
    def counts(word: str) -> list[int]:
        found = [0] * LETTER_GROUPS
        for letter in word:
            found[ord(letter) % LETTER_GROUPS] += 1
        return found

    def add(self, counts: list[int], item: tuple) -> None:
        node = self.root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(item)

    def within_one(self, counts: list[int]) -> list[tuple]:
        """Items with at most one letter more in one letter group, and one fewer in one."""
        found, ways = [], [(self.root, 0, 1, 1)]
        while ways:
            node, level, surplus, deficit = ways.pop()
            if level == LETTER_GROUPS:
                found.extend(node)
                continue
            count = counts[level]
            if count in node:
                ways.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                ways.append((node[count + 1], level + 1, 0, deficit))
            if deficit and count - 1 in node:
                ways.append((node[count - 1], level + 1, surplus, 0))
        return found


def _near_in_groups(rows: pd.DataFrame) -> pd.DataFrame:
    """The near words among rows (key, rest, word, n) with an equal key, each pair both ways."""
    found, key, trie = [], None, LetterCountTrie()
    rows = rows[rows.duplicated("key", keep=False)].sort_values("key", kind="stable")
    for own, rest, word, n in zip(rows["key"], rows["rest"], rows["word"], rows["n"], strict=True):
        if own != key:
            key, trie = own, LetterCountTrie()
        counts = trie.counts(rest)
        for other, other_word, other_n in trie.within_one(counts):
            if one_edit(rest, other) and one_edit(word, other_word):
                found += [(word, other_word, other_n), (other_word, word, n)]
        trie.add(counts, (rest, word, n))
    return pd.DataFrame(found, columns=["word", "near", "near_n"])


def _halved(rows: DataFrame) -> DataFrame:
    """Rows (key, rest, word, n) with each rest cut in half, once keeping its beginning and once its end as part of the key.

    Two rests of lengths s and s or s + 1 meet in the halves of s // 2 letters.
    """
    length = F.length("rest")
    sizes = F.array_distinct(F.array(*[F.floor(F.greatest(length - less, F.lit(0)) / 2).cast("int") for less in (1, 0)]))
    rows = rows.select("*", F.explode(sizes).alias("half"))
    first = F.struct(F.xxhash64("key", "half", F.lit("first"), F.substring("rest", 1, F.col("half"))).alias("key"),
                     F.substring("rest", F.col("half") + 1, length).alias("rest"))
    last = F.struct(F.xxhash64("key", "half", F.lit("last"), F.substring("rest", length - F.col("half") + 1, F.col("half"))).alias("key"),
                    F.substring("rest", F.lit(1), length - F.col("half")).alias("rest"))
    cuts = F.when(F.col("half") == 0, F.array(first)).otherwise(F.array(first, last))
    return rows.select(F.inline(cuts), "word", "n", "half")


def near_words(words: DataFrame, most_alike: int = MOST_ALIKE) -> DataFrame:
    """For distinct words with their counts (word, n): every near word, with its count, as (word, near, near_n).

    A pair may come more than once.  ``most_alike`` only changes how the work is cut.
    """
    rows = _halved(words.select(F.lit(0).cast("long").alias("key"), F.col("word").alias("rest"), "word", "n"))
    groups = rows.where(F.col("half") == 0)  # rests of at most two letters, of which there are few
    while True:
        rows = rows.where(F.col("half") > 0)
        large = saved(rows.groupBy("key").count().where(F.col("count") > most_alike).select("key"))
        if large.isEmpty():
            groups = groups.unionByName(rows)
            break
        groups = groups.unionByName(rows.join(large, "key", "left_anti"))
        rows = saved(_halved(rows.join(large, "key", "left_semi").drop("half")))
        groups = groups.unionByName(rows.where(F.col("half") == 0))
    tasks = max(1, math.ceil(3 * words.count() / TASK_ROWS))
    return groups.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInPandas(
        lambda rows: _near_in_groups(rows), "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Where the chain of forms that begins at each word ends, for rows (word, form)."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = saved(ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                               F.col("next").isNotNull().alias("moved")))
        if ends.where("moved").isEmpty():
            return ends.drop("moved")
        ends = ends.drop("moved")


def spelling_variants(words: DataFrame, word: Column, at_least: int = 7, occurrences: int = 2, ratio: int = 10) -> DataFrame:
    """The distinct words among rows that each hold one occurrence, with the spelling that each is a variant of.

    Only words with ``at_least`` letters and so many ``occurrences`` are returned.  Of a word's near
    words, the commonest is its ``form`` if it occurs at least ``ratio`` times as often; of equally
    common ones, the first by code points.  ``root`` is where following the forms ends, the word
    itself if it has none.  ``n``, ``n_near`` and ``form_n`` count a word's occurrences, its near
    words and its form's occurrences.  Null words are left out.
    """
    counted = saved(words.select(word.alias("word")).where(F.length("word") >= at_least)
                    .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= occurrences))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(counted).distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    enough = -F.col("best.less") >= ratio * F.col("n")
    found = saved(counted.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where(F.col("form").isNotNull()).select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
