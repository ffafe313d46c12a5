"""Byte-pair encoding by an automaton made of the merges, and decoding.

The automaton reads pieces of the vocabulary.  It starts with one state from which every
single character leads back to it.  Each merge ``a b`` then adds one gadget, in order:

- ``a`` leads to a state of its own, which no longer goes on with ``b``;
- wherever ``a`` can be read, and ``b`` after it, the joined piece can be read as well, and
  leads to the state that ``b`` led to.

After the last merge, it accepts exactly those rows of pieces that the merges produce, one
for each word.  A gadget is kept as what it changes; the table of moves is filled in as
words need them.  So a word takes one pass over the pieces found in it: the row of every
beginning of the word is known from the rows before it.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import cached_property, lru_cache
from string import ascii_letters

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Stands for the end of a word inside the automaton; it can't come from a text, whose bytes are letters here.
END = "￿"
#: Marks that may end a word; an apostrophe, which may join one, is not among them.
PUNCTUATION = b".,;:!?"
#: Moves and words that a worker remembers before it forgets some, and the longest such word; results don't depend on them.
REMEMBERED, LONGEST = 200_000, 200


class MergeAutomaton:
    """Splits words into the pieces that a list of merges leads to."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end_of_word: str = ""):
        self.lost: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.moves: dict[tuple[int, int], bool] = {}
        made = {vocabulary[a + b] for a, b in merges}
        for step, (a, b) in enumerate(merges):
            left, right, joined = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if joined in self.parts or any(p in made and p not in self.parts for p in (left, right)):
                raise ValueError(f"merge {step} joins {a!r} and {b!r} before they are made, or makes their piece again")
            self.lost[left, right] = step
            self.parts[joined] = step, left, right
        self.pieces, self.lengths = ahocorasick.Automaton(), {}
        for piece, number in vocabulary.items():
            last = end_of_word and piece.endswith(end_of_word)
            text = piece.removesuffix(end_of_word) + END if last else piece
            self.pieces.add_word(text, (len(text), number))
            self.lengths[number] = len(text)
        self.pieces.make_automaton()
        self.end = END if end_of_word else ""

    def _reads(self, last: int, piece: int) -> bool:
        """Whether ``piece`` can be read in the state that ``last`` leads to."""
        made = len(self.lost)
        while True:  # the joined piece could be read where its left part could, when it was made
            state, before = last, len(self.lost)
            while True:  # the joined piece led to the state that its right part led to, when it was made
                step = self.lost.get((state, piece), before)
                if step < before and step <= made:
                    return False
                if state not in self.parts:
                    break
                before, _, state = min(before, self.parts[state][0]), *self.parts[state][1:]
            if piece not in self.parts:
                return True
            made, piece, _ = self.parts[piece]

    def split(self, word: str) -> array:
        """Numbers of the pieces of a word, whose characters must all be in the vocabulary."""
        word += self.end
        last, moves = array("i", [-1]) * (len(word) + 1), self.moves
        for at, (length, piece) in self.pieces.iter(word):
            at += 1
            if last[at] >= 0:  # only one piece ends a row here
                continue
            if length < at:
                move = last[at - length], piece
                reads = moves.get(move)
                if reads is None:
                    if len(moves) > REMEMBERED:
                        moves.clear()
                    reads = moves[move] = move[0] >= 0 and self._reads(*move)
                if not reads:
                    continue
            last[at] = piece
        found, at = array("i"), len(word)
        while at > 0:
            piece = last[at]
            if piece < 0:
                raise ValueError("the word has a character that is not in the vocabulary")
            found.append(piece)
            at -= self.lengths[piece]
        found.reverse()
        return found


def _as_bytes(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class WordTokenizer:
    """Encodes and decodes texts with the merges of a ``tokenizers`` JSON file.

    White space must only separate words, so that a word is encoded the same wherever it
    stands.  Texts are normalised and split into words by the rules of the file.  The strings
    of special tokens in a text become these tokens.
    """

    def __init__(self, definition: str):
        rules, self.rules = json.loads(definition), Tokenizer.from_str(definition)
        model = rules["model"]
        if model["type"] != "BPE" or self._words(" a\n b ") != self._words("a") + self._words("b"):
            raise ValueError("needs byte-pair merges over words that white space separates")
        self.model = model
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.labels = {i: label for label, i in [*model["vocab"].items(), *self.special.items()]}
        # Whether the rules make a lower-case word of ASCII letters, and another of the punctuation after them.
        self.letters_are_words = all(self._words(f"{run}{mark}") == [run.lower(), mark] for run in (ascii_letters, ascii_letters[::-1])
                                     for mark in (PUNCTUATION.decode(), PUNCTUATION.decode()[::-1]))
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @cached_property
    def automaton(self) -> MergeAutomaton:
        """The merges as an automaton; only encoding needs it."""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in self.model["merges"]]
        return MergeAutomaton(self.model["vocab"], merges, self.model["end_of_word_suffix"] or "")

    def _words(self, text: str) -> list[str]:
        text = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(text)]

    def _encode_part(self, text: str) -> bytes:
        """Ids of a stretch of text without white space."""
        found, at = array("i"), 0
        for special in [*self.specials.finditer(text), None]:
            for word in self._words(text[at:special.start() if special else None]):
                found.extend(self.automaton.split(word))
            if special:
                found.append(self.special[special.group()])
                at = special.end()
        return _as_bytes(found)

    def _ids(self, part: bytes) -> bytes:
        """Ids of a stretch of text without white space, which are worked out once for all its occurrences."""
        ids = self.known.get(part)
        if ids is not None:
            return ids
        if self.letters_are_words:
            word = part.rstrip(PUNCTUATION)
            if word.isalpha() and (len(word) < len(part) or not word.islower()):
                return self._ids(word.lower()) + (self._ids(part[len(word):]) if len(word) < len(part) else b"")
        ids = self.older.get(part)
        if ids is None:
            text = part.decode("utf-8")
            ids = _as_bytes(self.automaton.split(text)) if self.letters_are_words and part.isalpha() else self._encode_part(text)
        if len(part) <= LONGEST:
            if len(self.known) >= REMEMBERED:  # words that still occur come back from the older ones
                self.older, self.known = self.known, {}
            self.known[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian 32-bit numbers; null counts as empty."""
        return b"".join(map(self._ids, (text or "").encode("utf-8", "replace").split()))

    def decode(self, ids: bytes | None) -> str:
        """The text of some ids: their labels, put together by the decoder of the file or else by spaces."""
        labels = map(self.labels.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())
        return self.rules.decoder.decode(list(labels)) if self.rules.decoder else " ".join(labels)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a worker process, which keeps the words it knows from task to task."""
    return WordTokenizer(definition)


def default_tokenizer() -> str:
    """The tokenizer file of lower-case words in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _definition(docs: DataFrame, path: str) -> Broadcast[str]:
    """The tokenizer file, read here and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def token_ids(docs: DataFrame, text: Column, path: str) -> Column:
    """A column for ``docs`` with the token ids of each whole text, as little-endian 32-bit numbers.

    Empty and null texts have none.  ``path`` is a ``tokenizers`` JSON file.
    """
    definition = _definition(docs, path)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_tokenizer(definition.value).encode)

    return encode(text)


def decoded(docs: DataFrame, ids: Column, path: str) -> Column:
    """A column for ``docs`` with the text of token ids as ``token_ids`` gives them; null counts as none."""
    definition = _definition(docs, path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(_tokenizer(definition.value).decode)

    return decode(ids)


def ids_and_texts(docs: DataFrame, text: Column, path: str) -> Column:
    """A column for ``docs`` with both the ``ids`` of each whole text and the text ``decoded`` from them."""
    definition = _definition(docs, path)

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        tokenizer = _tokenizer(definition.value)
        ids = texts.map(tokenizer.encode)
        return pd.DataFrame({"ids": ids, "decoded": ids.map(tokenizer.decode)})

    return both(text)
