"""Every corpus operator on small rows that the tests build, odd ones included, against brute force."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from rillet.llm import (
    embeddings,
    exact_dedup,
    html_text,
    language_model,
    mixing,
    near_dedup,
    packing,
    passages,
    token_counts,
    toxicity,
)
from rillet.llm.common import n_words

DOCS = "doc_id long, text string, source string, kept boolean, row string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Invented texts: passages shared by several, near copies, exact copies and odd ones."""
    draw = random.Random(3)
    some = lambda n: " ".join(f"w{draw.randrange(400)}" for _ in range(n))
    shared, base = some(60), some(200).split()
    near = [" ".join([*base[:i * 7], f"x{i}", *base[i * 7 + 1:]]) for i in range(6)]
    return [None, "", " \n ", "one", "a  b\tc", "a b c", "é ünï 漢字 \U0001f600", *near, near[0],
            *(f"{some(30)} {shared}\n{some(k)}" for k in (0, 3, 50)), f"{shared} {some(9)} {shared}", some(30_000), "A a A b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["s1", None, "s2"][i % 3], True, "extra") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def by_id(frame):
    return {r[0]: r[1:] for r in frame.collect()}


def components_of(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("bits", [64, 5])
def test_exact_duplicates(docs, none, bits):
    key = exact_dedup.text_identity(docs, F.col("text"), bits=bits, block_bytes=64 if bits == 64 else 1 << 20)
    groups = defaultdict(set)
    for text, name in docs.select("text", key).collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(name)
    assert all(len(g) == 1 for g in groups.values()) and len(set.union(*groups.values())) == len(groups)
    found = by_id(exact_dedup.exact_duplicates(docs))
    assert found[4][:3] == (4, 2, True) and found[5][:3] == (4, 2, False) and found[1][:2] == (0, 2)
    assert found[5][3] == hashlib.sha256(b"a b c").hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r[0] for r in kept.collect()} == {i for i, r in found.items() if r[2]}
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0


def test_near_duplicates(docs, none):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        own = words(text)
        sets[i] = {tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    root = components_of(sets, links)
    count = Counter(x for link in links for x in link)
    assert len(links) > 5
    assert by_id(near_dedup.near_duplicates(docs)) == {i: (count[i], root[i], root[i] == i) for i in sets}
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_in_tiles(docs, monkeypatch):
    whole = by_id(near_dedup.near_duplicates(docs))
    monkeypatch.setattr(near_dedup, "TILE_CLASSES", 2)
    assert by_id(near_dedup.near_duplicates(docs)) == whole


def test_near_duplicates_with_repeated_ids(spark):
    base = [f"w{i}" for i in range(100)]
    near, other, alone = " ".join([*base, "end"]), " ".join(f"x{i}" for i in range(50)), " ".join(f"y{i}" for i in range(50))
    rows = [(1, other), (1, " ".join(base)), (2, alone), (2, near), (3, f"{other} end"), (3, alone[:-4] + " z")]
    for own in (rows, rows[::-1]):
        frame = spark.createDataFrame(own, "doc_id long, text string").coalesce(1)
        found = sorted(near_dedup.near_duplicates(frame).collect())
        assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (2, 1, 2, True), (3, 1, 1, False), (3, 1, 2, False)]
        assert {tuple(r) for r in near_dedup.drop_near_duplicates(frame).collect()} == set(rows[:3])


def test_pairs_are_pruned_only_when_hopeless():
    for compared in (16, 32, 64):
        least = near_dedup.least_matches(0.8, compared, 1e-6)
        missed = sum(math.comb(compared, k) * 0.8**k * 0.2 ** (compared - k) for k in range(least))
        assert least > 1 and missed < 1e-5


def test_repeated_passages(docs, none):
    texts = [words(t) for t in made_up_texts()]
    seen = Counter(tuple(t[j:j + 35]) for t in texts for j in range(len(t) - 34))
    found = by_id(passages.remove_repeats(docs.withColumnRenamed("doc_id", "id")))
    removed = 0
    for i, own in enumerate(texts):
        gone = {k for j in range(len(own) - 34) if seen[tuple(own[j:j + 35])] > 1 for k in range(j, j + 35)}
        removed += len(gone)
        assert found[i] == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    assert removed > 300
    assert passages.remove_repeats(none.withColumnRenamed("doc_id", "id")).count() == 0


def test_language_model(docs, none):
    parts = docs.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 3).alias("part"))
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    texts = {i: [*(w.translate(fold) for w in words(t)), "\n"] for i, t in enumerate(made_up_texts())}
    seen = Counter(w for i, t in texts.items() if i % 3 != 2 for w in t)
    total = sum(seen.values())
    for i, (part, n, known, trained, base, score) in by_id(language_model.score_texts(parts)).items():
        own = texts[i]
        assert (part, n, known, trained) == (i % 3, len(own), sum(w in seen for w in own), total)
        assert base == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own))
        assert -math.inf < score < 0
    assert language_model.score_texts(none.select(F.col("doc_id").alias("id"), "text", F.lit(0).alias("part"))).count() == 0


def test_mixture_weights_follow_the_better_estimate():
    weights = language_model.learn_weights(np.array([5, 5]), np.array([[0.5, 0.01, 0.001], [1e-12, 0.2, 0.001]]), np.array([900.0, 100.0]))
    assert weights[5, 0] > 0.8 and weights.sum(axis=1) == pytest.approx(np.ones(len(weights)))


def test_mixing(spark, docs, none):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.choice([0, 1, 7, 30])) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.repetitions(sized, mixing.source_targets(sized, F.col("source"), F.col("size"), [5.0, 2.0, 1.0], 1.5, 2.0),
                               F.col("source"), F.col("size"), F.col("doc_id")).select("row.*", "source_size", "target", "times").collect()
    assert len(found) == len(rows)
    size, target, taken = {}, {}, Counter()
    for r in found:
        size[r.source], target[r.source] = r.source_size, r.target
        taken[r.source] += r.size * r.times
        assert r.times <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] and abs(taken[s] - target[s]) <= 30 for s in size)
    free = {s: target[s] / w for s, w in {"a": 5, "b": 2, "c": 1, None: 5}.items() if target[s] < 2 * size[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    mixed = [mixing.mix(d, F.col("source"), n_words(F.col("text")), F.col("doc_id"), [5.0, 2.0, 1.0], 1.5, 2.0) for d in (docs, none)]
    assert mixed[0].columns == docs.columns and mixed[1].count() == 0


def test_packing(docs, none):
    args = F.col("doc_id"), n_words(F.col("text")), F.col("source"), F.xxhash64("text")
    rows = packing.pack(docs, *args, capacity=256).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r.bin].append(r)
    texts = made_up_texts()
    assert {r.doc_id for r in bins.pop(None)} == {i for i, t in enumerate(texts) if not words(t)}
    lengths = Counter()
    for own in bins.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 256
        assert len({texts[r.doc_id] for r in own}) == len(own)
        lengths.update({r.doc_id: r.length for r in own} if len(own) == len({r.doc_id for r in own}) else {})
    assert all(lengths[i] == len(words(t)) for i, t in enumerate(texts) if words(t))
    assert packing.pack(none, *args).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    # The bin with exactly the room has a copy of the last piece in it, so the next one is taken.
    found = packing.best_fit([70, 60, 30, 30], ["x", "y", "x", "z"], list("abcd"), 100)
    assert found == [(0, 0), (1, 0), (1, 60), (0, 70)]


def test_token_counts(docs, none):
    vocabulary = {"▁": -2.0, "a": -3.0, "b": -3.0, "▁a": -3.0, "ab": -6.0, "aa": -6.0, "▁one": -4.0, "é": -5.0, "w": -4.0, "▁w1": -7.0}
    bytes_ = [(f"<0x{i:02X}>", 0.0) for i in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary.items(), *bytes_], unk_id=0, byte_fallback=True))
    exact.normalizer = normalizers.Sequence([normalizers.Replace(Regex(r"[\x20\x09-\x0D]+"), " "), normalizers.Strip()])
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = [*made_up_texts(), "aaab abab baab aaaa bbb"]
    counter = token_counts.PieceCounter(vocabulary)
    assert [counter.count(t) for t in texts] == [len(exact.encode(t or "").ids) for t in texts]
    assert docs.select(token_counts.token_counts(docs, F.col("text"), vocabulary)).count() == len(made_up_texts())
    assert none.select(token_counts.token_counts(none, F.col("text"), vocabulary)).count() == 0


def test_vocabulary_file():
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(vocabulary) > 30_000 and "<unk>" not in vocabulary and "<0x0A>" not in vocabulary


def test_toxicity(spark, docs, none):
    draw = random.Random(5)
    # Invented words; "grumph" and its inflections stand for toxic ones.
    plain = lambda: " ".join("".join(draw.choices("abcdeilnorst", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 60)))
    rows = [(i, plain() + (" " + " ".join("grumph" + draw.choice(["", "s", "ed", "ing", "y"]) for _ in range(3)) if i % 4 == 0 else ""),
             int(i % 4 == 0)) for i in range(1200)]
    labelled = spark.createDataFrame([*((i, t, y) for i, t, y in rows[:900]), (5000, None, 0), (5001, "x", None)], "id long, text string, label int")
    model = toxicity.fit(labelled)
    scores = model.scores([t for _, t, _ in rows[900:]])
    right = [(s >= 0.5) == bool(y) for s, (_, _, y) in zip(scores, rows[900:], strict=True)]
    assert sum(right) > 0.97 * len(right)
    assert model.scores(["so grumphier"])[0] > model.scores(["so nicer"])[0]
    found = [r[0] for r in docs.select(toxicity.toxicity(docs, model, F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in found)
    empty = toxicity.fit(labelled.limit(0))
    assert none.select(toxicity.toxicity(none, empty, F.col("text"))).count() == 0
    assert max(empty.scores(["a b", None])) < 0.01


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    vectors = {i: (centres[i % 12] + draw.normal(size=24) * 0.18).astype(np.float32).tolist() for i in range(400)}
    vectors |= {400: vectors[3], 401: None, 402: [0.0] * 24, 403: [1.0, None] + [0.0] * 22, 404: [float("nan")] * 24,
                405: [float("inf")] + [1.0] * 23, 406: [2 * x for x in vectors[7]], 407: [],
                408: [1.0] + [0.0] * 23, 409: [1.0] + [-0.0] * 23}
    fine = {i: np.array(v, float) for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in fine.items()}
    links = [(a, b) for a in unit for b in unit if a < b and unit[a] @ unit[b] >= 0.95]
    count, root = Counter(x for link in links for x in link), components_of(vectors, links)
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    assert len(links) > 100
    expected = {i: (count[i], root[i], root[i] == i) for i in vectors}
    assert by_id(embeddings.near_vectors(frame)) == expected
    assert embeddings.near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_in_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 20)
    test_near_vectors(spark)


def test_near_vectors_meet_in_bounded_tiles(spark, monkeypatch):
    # Evenly spread vectors, nearly all of which are within reach of every cell, and a dense group.
    draw = np.random.default_rng(4)
    vectors = np.concatenate([draw.normal(size=(300, 24)), draw.normal(size=24) + draw.normal(size=(100, 24)) * 0.05]).astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.6, 1)
    root = components_of(range(400), np.argwhere(linked).tolist())
    monkeypatch.setattr(embeddings, "CELL_ROWS", 20)
    monkeypatch.setattr(embeddings, "TILE_NUMBERS", 50 * 24)
    compare = embeddings.linked_pairs

    def bounded(home, others, threshold):
        assert max(len(home), len(others)) <= 100
        return compare(home, others, threshold)

    monkeypatch.setattr(embeddings, "linked_pairs", bounded)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    links = (linked | linked.T).sum(axis=1)
    assert by_id(embeddings.near_vectors(frame, threshold=0.6)) == {i: (links[i], root[i], root[i] == i) for i in range(400)}


@pytest.mark.parametrize("sent", [10, 0])
def test_page_texts(spark, sent):
    # Made-up pages; "Join us" recurs on one host without any telling name.
    page = lambda i: (f"<html><head><title>T</title></head><body><div class=x>Join us</div><div><p>Text <b>{i}</b>&amp;more<br>end"
                      "<div class='reader comments'>bad</div></div><script>var a='</p>';</script><footer>f</footer></body></html>")
    rows = [(i, "https://Host.example/a", page(i), "x") for i in range(12)]
    rows += [(20, "http://other.example", page(20), "x"), (21, None, None, None), (22, "x", "", "x"), (23, "x", "5 < 6 <i>a</i>b &am", "x"),
             (24, "https://host.example", "<article><div class=x>Join us</div> <header>Head</header>body <nav>n</nav", "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, extra string")
    found = {r.page_id: r.text for r in html_text.extract_text(frame, most_sent=sent).collect()}
    assert all(found[i] == f"Text {i}&more end" for i in range(12))
    assert found[20] == "Join us Text 20&more end"
    assert (found[21], found[22], found[23], found[24]) == ("", "", "5 < 6 ab &am", "Join us Head body")
    assert html_text.extract_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize(("page", "text"), [
    # Made-up pages whose main text stands in an element that looks like an aside.
    ('<form id="aspnetForm"><nav>Menu</nav><article>Body</article><footer>End</footer></form>', "Body"),
    ('<form id="aspnetForm"><nav>Menu</nav><div>Body</div></form>', "Body"),
    ('<form><div>Log in</div><article>Body</article></form>', "Body"),
    ('<div class="content has-sidebar"><article>Body</article><div class="sidebar">Side</div></div>', "Body"),
    ('<div class="no-sidebar"><div>Body</div></div>', "Body"),
    ('<div class="content-sidebar-wrap"><p>Menu</p><main>Body <b>bold</b></main><p>Side</p></div>', "Body bold"),
    ('<main><div class="content-sidebar-wrap"><article>Body</article><p>Side</p></div></main>', "Body"),
    ('<nav>Menu<article>Body</article>', "Body"),
    # Articles that are comments or teasers.
    ('<aside><article>Teaser</article></aside><article>Body</article><div class="comments"><article>Reply</article></div>', "Body"),
    ('<article>Body<section class="comment-list"><article>Reply</article></section></article>', "Body"),
    ('<article>Body<article class="comment">Reply</article></article><div class="related-posts"><article>Teaser</article></div>', "Body"),
])
def test_main_text_in_wrappers(page, text):
    assert html_text.read_page(f"<html><body>{page}</body></html>", "host.example")[0] == text


def test_copies_of_a_page_are_no_template(spark):
    # Made-up pages without an article element; one of them is stored under 12 addresses, with another date each time.
    page = lambda body, i: (f"<div class=top>Join us</div><div class=content><p>{body} stands in a long paragraph.</p>"
                            f"<p>{body} ends.</p></div><div>Day {i}</div>")
    rows = [(i, f"http://host.example/{i}", page("Copied text" if i < 12 else f"Text {i}", i)) for i in range(24)]
    found = by_id(html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "text"))
    assert found[3][0] == "Copied text stands in a long paragraph. Copied text ends. Day 3"
