"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word, and a forward pass keeps
for each position the score of the best split up to it and how many pieces that has.
Ties go to the longer last piece, as in the tokenizer: a later piece must be strictly
better.  Pieces don't cross white space, so a word counts the same wherever it stands,
and a task works out each distinct word once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The mark that stands for the space before a word.
SPACE_MARK = "▁"
#: What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words a task remembers before it starts afresh; results don't depend on it.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without control and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}


class PieceCounter:
    """Counts the pieces of words; unknown characters count one for each byte."""

    def __init__(self, vocabulary: dict[str, float]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def pieces_in(self, word: str) -> int:
        """Number of pieces in the best split of a word with its space mark."""
        # Only as many positions are kept as the longest piece has letters.
        kept = self.longest + 1
        scores, counts = [0.0] * kept, [0] * kept
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        ahead = next(matches, None)
        for end in range(1, len(word) + 1):
            found = []
            while ahead and ahead[0] + 1 == end:
                found.append(ahead[1])
                ahead = next(matches, None)
            best, count, single = None, 0, False
            for length, score in sorted(found, reverse=True):
                score += scores[(end - length) % kept]
                single |= length == 1
                if best is None or score > best:
                    best, count = score, counts[(end - length) % kept] + 1
            if not single:
                score = scores[(end - 1) % kept] + self.unknown
                if best is None or score > best:
                    best, count = score, counts[(end - 1) % kept] + len(word[end - 1].encode("utf-8", "replace"))
            scores[end % kept], counts[end % kept] = best, count
        return counts[len(word) % kept]

    def count(self, text: str | None) -> int:
        """Number of tokens in a whole text; null counts as empty."""
        words, known, total = iter((text or "").encode("utf-8", "replace").split()), self.known, 0
        while some := list(islice(words, 100_000)):
            if len(known) > REMEMBERED:
                known.clear()
            for word in set(some).difference(known):
                known[word] = self.pieces_in(SPACE_MARK + word.decode("utf-8"))
            total += sum(map(known.__getitem__, some))
        return total


def token_counts(docs: DataFrame, text: Column, vocabulary: dict[str, float]) -> Column:
    """A column for ``docs`` with the number of tokens of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def default_vocabulary() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
