"""Parts of articles whose names look like asides, pages with unclosed tags, long hosts, and counts beyond 32 bits."""

import time

import numpy as np
import pytest

from rillet.llm import blocks
from rillet.llm.html_text import read_page
from rillet.llm.token_counts import PieceCounter


def test_parts_of_an_article_stay_whatever_their_names():
    parts = "".join(f"<div class='{n}'>{n}</div>" for n in ("related-work", "ad-hoc", "share-price", "search", "social notice"))
    asides = "<div class='ad'>bad</div><div class='reader-comments'>bad</div><aside>bad</aside><form>bad</form>"
    page = f"<body><div class='search'>bad</div><article><p>first</p>{parts}{asides}</article></body>"
    assert read_page(page, "host.example")[0] == "first related-work ad-hoc share-price search social notice"


@pytest.mark.parametrize("start, after", [("<font>", "<br>"), ("<div>", "</p>"), ("<form>", "<nav>"), ("<b>", "<p>x")])
def test_unclosed_tags_take_linear_time(start, after):
    began = time.process_time()
    read_page(start * 20_000 + (after + "x") * 20_000, "host.example")
    assert time.process_time() - began < 3


def test_hosts_with_the_same_beginning_are_different_sites():
    page = "<body><div>Join us</div></body>"
    assert not read_page(page, "a" * 70 + ".one")[1] & read_page(page, "a" * 70 + ".two")[1]


def test_counts_beyond_32_bits():
    items, most = np.array([7, 9, 7], np.uint64), np.array([3_000_000_000, 1, 3_000_000_000], np.uint32)
    found, first = blocks.summed(items, [most, np.array([1, 1, 1])])
    assert found.tolist() == [[6_000_000_000, 2], [1, 1], [6_000_000_000, 2]] and first.tolist() == [True, True, False]
    answer = blocks.pa.compress(blocks._planes(found.reshape(-1)), codec="zstd", asbytes=True)
    assert blocks._answer({"answer": answer, "width": 2, "items": 3, "wide": True}).tolist() == found.tolist()
    assert blocks.summed(items, [np.array([1, 1, 1])])[0].dtype == np.uint32


def test_a_very_long_word_needs_little_memory():
    import tracemalloc
    counter = PieceCounter({"▁": -2.0, "a": -1.0, "aa": -1.5, "aaaa": -2.0})
    word = "a" * 400_001
    tracemalloc.start()
    assert counter.pieces_in(word) == 100_001
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()
