"""Byte-pair encoding against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rillet.llm import bpe


@pytest.fixture(scope="module")
def ours():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.WordTokenizer(file.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_tokenizer())


def made_up_texts():
    """Invented texts: odd characters, repeated letters, special tokens and random letters of several alphabets."""
    draw = random.Random(5)
    alphabets = ["ab", "aeiou ", "abcdefghijklmnopqrstuvwxyz", "thing er", "0123's!?", "éß中́Σİ", "\n\t\x1c\xa0", ["<|endoftext|>"]]
    return ["", " ", "aaaaaaaaaaaaa aaa", "it's WE'LL", "́x", "a<|endoftext|>b", "漢字かな" * 50, *(
        "".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randrange(60))) for _ in range(3000))]


def test_ids_and_decoded_texts_are_those_of_the_library(ours, library):
    for text in made_up_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids, text
        assert ours.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_forgetting_words_and_moves_changes_nothing(ours, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    text = " ".join(made_up_texts()[:400])
    assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_one_very_long_word(ours):
    assert len(ours.encode("abcdefgh" * 50_000)) > 50_000


@pytest.mark.parametrize("vocabulary, merges, error", [
    ({"a": 0, "b": 1, "ab": 2, "abb": 3}, [("ab", "b"), ("a", "b")], "before they are made"),
    ({"a": 0, "b": 1, "ab": 2, "aab": 3, "aa": 4}, [("a", "b"), ("a", "ab"), ("a", "a"), ("aa", "b")], "again")])
def test_merges_out_of_order_are_refused(vocabulary, merges, error):
    with pytest.raises(ValueError, match=error):
        bpe.MergeAutomaton(vocabulary, merges)


def test_a_character_outside_the_vocabulary_is_an_error():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        bpe.MergeAutomaton({"a": 0}, []).split("axa")


def test_tokenizers_that_keep_white_space_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space separates"):
            bpe.WordTokenizer(file.read())


def test_columns_of_null_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "The the", "x"), (3, "The the", "x")], "doc_id long, text string, ids string")
    path = bpe.default_tokenizer()
    made = docs.select("doc_id", bpe.token_ids(docs, F.col("text"), path).alias("made"))
    rows = made.select("doc_id", F.octet_length("made"), bpe.decoded(made, F.col("made"), path)).collect()
    assert sorted(map(tuple, rows)) == [(1, 0, ""), (2, 0, ""), *[(3, 8, "the</w> the</w>")] * 2]
    both = docs.select(bpe.ids_and_texts(docs, F.col("text"), path).alias("made")).select("made.*").collect()
    assert sorted((len(r.ids), r.decoded) for r in both) == [(0, ""), (0, ""), *[(8, "the</w> the</w>")] * 2]
    assert docs.limit(0).select(bpe.token_ids(docs, F.col("text"), path)).collect() == []
