"""Main text of web pages, without the templates of their sites.

Every element is hashed with all it contains.  Subtrees that recur on many pages of one
host are its template (menus, footers, notices) and are deleted from all its pages.  Pages
with the same main content count once, so that a page stored under many addresses is no
template; the longest block of text stands for the content of a page.  What
a site shows on too few pages to tell, or varies from page to page, is known by its
element or by its class names; in an article, only reader comments and adverts are, since
its own parts may have any name.  The text of an article stays even where it recurs, as
copies of an article and license lines do, and where an element around it looks like an
aside, as layout wrappers and forms around a whole page do.

Pages are read twice, once to count subtrees and once to extract.  Subtrees are dealt out
together with the contents they occur with, and counts are combined before they are
shuffled, so a host with a third of all pages is no hot spot.  Templates are
few; they go to all tasks up to ``MOST_SENT`` of them, and beyond that each page is joined
with those of its own subtrees that recur.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved

#: Pages of a host with different contents on which a subtree makes it a template.
MANY_PAGES = 10
MOST_SENT = 1_000_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>[^>\"']*(?:(?:\"[^\"]*\"|'[^']*')[^>\"']*)*)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
#: Elements that hold no main text.
ASIDE = frozenset("head nav aside footer form button select dialog menu object video audio canvas".split())
#: Elements that hold main text.
MAIN = frozenset("article main".split())
#: Elements that are never deleted as a whole.
WHOLE = MAIN | {"html", "body"}
#: Words in class names, ids and roles of what isn't main text.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related search "
    "share sharing sidebar social sponsor sponsored subscribe".split())


#: Names of what holds comments and teasers, which may be articles themselves.
ITEM_NAMES = frozenset("comment comments disqus related".split())
#: Class names that hold reader comments and adverts even in an article: a word of the name, or all of it.
COMMENT_NAMES = frozenset("comment comments disqus".split())
ADVERT_NAMES = frozenset("ad ads advert advertisement adverts".split())
#: Words before a name that tell what a page has elsewhere, as in "has-sidebar".
ABOUT = frozenset("has have no not with without".split())
#: A form around one of these is a form around the whole page.
FRAMED = frozenset("h1 nav footer main".split())

#: An element may hold the main text, may look like an aside but wrap the main text, or be an aside with all articles in it.
PLAIN, WRAPPER, ASIDE_WITH_ARTICLES = range(3)


class _Doubtful(str):
    """Articles in an aside, which are the main text only if the page has no other."""


def _named_aside(value: str, in_article: bool) -> int:
    """What the class names, id or role of an element tell about it."""
    kind = PLAIN
    for name in value.lower().split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        found = {w for before, w in zip(["", *words], words, strict=False) if w in ASIDE_NAMES and before not in ABOUT}
        if in_article and not found & COMMENT_NAMES and not (len(words) == 1 and found & ADVERT_NAMES):
            continue
        if found:
            kind = max(kind, ASIDE_WITH_ARTICLES if len(words) == 1 or found & ITEM_NAMES else WRAPPER)
    return kind


def _aside(tag: str, more: str, in_main: bool, in_article: bool) -> int:
    """Whether an element is known by its name or attributes to hold no main text."""
    if tag in WHOLE and not (tag == "article" and in_main):
        return PLAIN
    if tag in ASIDE or (tag == "header" and not in_main):
        return WRAPPER if tag == "form" else ASIDE_WITH_ARTICLES
    return max((_named_aside(names, in_article) for names in _NAMES.findall(more)), default=PLAIN) if "=" in more else PLAIN


def read_page(page: str | None, host: str | None, templates: frozenset[int] | set[int] = frozenset()) -> tuple[str, set[int], int]:
    """The text of a page without the templates given, the names of its subtrees outside its main text, and its content.

    The content is a hash of the longest block of text.
    Null counts as an empty page.  Unclosed elements end with the one around them.
    """
    page, key = page or "", blake2b((host or "").encode("utf-8", "replace"), digest_size=16).digest()
    text: list[str] = []
    names: set[int] = set()
    # Per open element: tag, kind of aside, where its text begins, its hash, and the main texts in it (begin, end, tag).
    open_: list[list] = []
    mains: list[tuple[int, int, str]] = []
    in_main = 0
    # How many elements of each tag are open, the places of the open ones that aren't inline, and the open forms.
    tags: Counter[str] = Counter()
    blocks: list[int] = []
    forms: list[list] = []

    def close() -> None:
        nonlocal in_main
        tag, aside, start, digest, holds = open_.pop()
        around = open_[-1][4] if open_ else mains
        tags[tag] -= 1
        if blocks and blocks[-1] == len(open_):
            blocks.pop()
        if tag == "form" and len(forms) > tags[tag]:
            forms.pop()
        in_main -= tag in MAIN
        if tag not in INLINE:
            text.append("\n")
        if not aside and (tag in MAIN or tag in WHOLE and not holds):
            holds = [(start, len(text), tag)]
        if aside and (holds or tag in MAIN):
            sure = [] if tag in MAIN else [m for m in holds if aside == WRAPPER or m[2] not in ("article", "aside")]
            kept = [piece for begin, end, _ in sure for piece in text[begin:end]]
            if not sure and not in_main:
                kept = [_Doubtful("".join(piece for begin, end, _ in holds for piece in text[begin:end]))]
            text[start:] = [*kept, "\n"]
            around.append((start, len(text), sure[0][2] if sure else "aside"))
        elif holds:
            around.extend(holds)
        elif not in_main:
            name = int.from_bytes(digest.digest(), "little", signed=True)
            if len(text) > start + 1:
                names.add(name)
            if aside or name in templates:
                text[start:] = ["\n"]
            if open_:
                open_[-1][3].update(digest.digest())
        elif aside:
            text[start:] = ["\n"]

    def add(piece: str) -> None:
        if piece:
            text.append(piece)
            if open_ and not in_main:
                open_[-1][3].update(piece.encode("utf-8", "replace"))

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if tags[tag] > 0:
                while open_[-1][0] != tag:
                    close()
                close()
            continue
        if tag not in INLINE:
            text.append("\n")
            depth = blocks[-1] + 1 if blocks else 0
            if depth and open_[depth - 1][0] == "p" or tag == "body" and depth and open_[depth - 1][0] == "head":
                while len(open_) >= depth:
                    close()
        if tag not in EMPTY:
            if tag in FRAMED:
                while forms:
                    forms.pop()[1] = PLAIN
            open_.append([tag, _aside(tag, found["more"], in_main > 0, tags["article"] > 0), len(text),
                          blake2b(tag.encode("utf-8", "replace"), digest_size=8, key=key), []])
            in_main += tag in MAIN
            tags[tag] += 1
            if tag not in INLINE:
                blocks.append(len(open_) - 1)
            if tag == "form":
                forms.append(open_[-1])
    add(page[at:])
    while open_:
        close()
    if any(tag in MAIN for _, _, tag in mains):
        text = [piece for piece in text if not isinstance(piece, _Doubtful)]
    whole = html.unescape("".join(text))
    longest = max((" ".join(block.split()) for block in whole.split("\n")), key=len)
    content = int.from_bytes(blake2b(longest.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
    return " ".join(whole.split()), names, content


def extract_text(pages: DataFrame, html_col: str = "html", url_col: str = "url", many_pages: int = MANY_PAGES,
                 most_sent: int = MOST_SENT) -> DataFrame:
    """The pages with a column ``text`` in place of their HTML; an empty or null page has an empty text."""
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    rows = pages.select(F.struct(*(c for c in pages.columns if c != html_col)).alias("row"),
                        F.col(html_col).alias("html"), host.alias("host"))

    @F.pandas_udf("array<long>")
    def subtrees(page: pd.Series, site: pd.Series) -> pd.Series:
        return pd.Series([sorted(read_page(p, s)[1]) for p, s in zip(page, site, strict=True)])

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            read = (read_page(p, s) for p, s in zip(batch["html"], batch["host"], strict=True))
            yield pd.DataFrame(sorted({(name, content) for _, names, content in read for name in names}),
                               columns=["subtree", "content"], dtype="int64")

    templates = saved(rows.select("html", "host").mapInPandas(occurrences, "subtree long, content long").distinct()
                      .groupBy("subtree").count().where(F.col("count") >= many_pages).select("subtree"))

    if templates.count() <= most_sent:
        known = pages.sparkSession.sparkContext.broadcast(frozenset(r[0] for r in templates.toLocalIterator()))

        @F.pandas_udf("string")
        def main_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            for page, site in batches:
                yield pd.Series([read_page(p, s, known.value)[0] for p, s in zip(page, site, strict=True)], dtype=object)

        return rows.select("row.*", main_text("html", "host").alias("text"))

    @F.pandas_udf("string")
    def own_text(page: pd.Series, site: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series([read_page(p, s, set() if o is None else set(o))[0]
                          for p, s, o in zip(page, site, own, strict=True)], dtype=object)

    page_key = _page_key(F.col("html"), F.col("host"))
    own = rows.select(page_key.alias("page"), F.explode(subtrees("html", "host")).alias("subtree")) \
        .join(templates, "subtree").groupBy("page").agg(F.collect_set("subtree").alias("own"))
    return rows.withColumn("page", page_key).join(own, "page", "left").select(
        "row.*", own_text("html", "host", "own").alias("text"))


def _page_key(page: Column, host: Column) -> Column:
    """The same for pages of one host with the same HTML, which have the same subtrees."""
    return F.struct(F.xxhash64(page, host), F.xxhash64(F.lit(1), page, host))
