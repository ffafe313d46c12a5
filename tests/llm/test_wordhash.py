import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rillet.llm import wordhash

TEXTS = st.lists(st.none() | st.text(alphabet="aAbé \t\n\x0b ", max_size=40), max_size=6)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.sampled_from([3, 8, 1 << 21]))
def test_equal_words_have_equal_hashes_and_counts_match(texts, piece):
    wordhash.PIECE, before = piece, wordhash.PIECE
    try:
        hashes, counts = wordhash.hash_words(texts)
    finally:
        wordhash.PIECE = before
    flat = [w for t in texts for w in words(t)]
    assert counts.tolist() == [len(words(t)) for t in texts]
    assert len(hashes) == len(flat)
    assert len(set(zip(hashes.tolist(), flat, strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


def test_case_folding_is_ascii_only():
    hashes, _ = wordhash.hash_words(["Ab ab É é"], fold_case=True)
    assert hashes[0] == hashes[1] and hashes[2] != hashes[3]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_runs_are_equal_exactly_for_equal_stretches(values, length):
    found = wordhash.runs(np.array(values, np.uint64), length).tolist()
    exact = [tuple(values[i:i + length]) for i in range(len(values) - length + 1)]
    assert len(found) == len(exact)
    assert len(set(zip(found, exact, strict=True))) == len(set(exact)) == len(set(found))
