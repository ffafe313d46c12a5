"""Exact duplicates by naming blocks.

A text is cut into blocks of a fixed number of bytes.  Every block gets an
integer name, then every adjacent pair of names gets one, and so on until one
name is left.  Two texts with as many blocks are equal exactly if their last
names are equal, provided that no name stands for two different things.

A name is a 128-bit number drawn from the content, so that it is the same in
every task and needs no numbering pass.  Whether it is free of collisions is not
assumed: all blocks and all pairs are grouped by name, and the smallest and the
largest content of a name must be the same bytes.  If they are not, everything
is named anew from the next seed.

Everything here is built-in functions: text crosses the network once, combined
before the shuffle, so a text that fills a third of the corpus costs no more than
one copy from each task.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import SPACE, saved

BLOCK_BYTES = 4096


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once per row, even where lambdas mention it."""
    return F.transform(F.array(value), use)[0]


def _name(seed: int, bits: int, *content: Column) -> Column:
    """A name of up to 128 bits for some content, as two integers."""
    spare = max(0, 64 - bits)
    return F.struct(*(F.shiftrightunsigned(F.xxhash64(F.lit(2 * seed + half), *content), spare).alias(part)
                      for half, part in enumerate(("hi", "lo"))))


def _block_names(text: Column, seed: int, bits: int, size: int) -> Column:
    """Array of (name, block) over the blocks of a text; an empty text is one empty block."""

    def cut(raw: Column) -> Column:
        last = F.floor((F.greatest(F.octet_length(raw), F.lit(1)) - 1) / size).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: _once(
            F.substring(raw, i * size + 1, F.lit(size)),
            lambda block: F.struct(_name(seed, bits, block).alias("name"), block.alias("block"))))

    return _once(F.encode(text, "UTF-8"), cut)


def _pair_names(names: Column, seed: int, bits: int) -> Column:
    """Struct of the number of blocks, the last name, and every (name, left, right) given to a pair."""
    name = "struct<hi:bigint,lo:bigint>"
    none = F.array().cast(f"array<struct<name:{name},left:{name},right:{name}>>")

    def level(state: Column, _: Column) -> Column:
        now = state["names"]

        def pair(i: Column) -> Column:
            left, right = F.get(now, i * 2), F.get(now, i * 2 + 1)
            fresh = _name(seed, bits, F.lit("pair"), left, right)
            return F.struct(F.when(right.isNull(), left).otherwise(fresh).alias("name"),
                            left.alias("left"), right.alias("right"))

        pairs = F.transform(F.sequence(F.lit(0), F.ceil(F.size(now) / 2).cast("int") - 1), pair)
        return _once(pairs, lambda made: F.struct(
            F.transform(made, lambda p: p["name"]).alias("names"),
            F.concat(state["pairs"], F.filter(made, lambda p: p["right"].isNotNull())).alias("pairs")))

    def join(first: Column) -> Column:
        levels = F.ceil(F.log2(F.size(first).cast("double"))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), levels), F.struct(first.alias("names"), none.alias("pairs")), level,
                           lambda done: F.struct(F.size(first).alias("blocks"), done["names"][0].alias("name"),
                                                 done["pairs"].alias("pairs")))

    return _once(names, join)


def _ambiguous(named: DataFrame, content: Column) -> bool:
    """Whether some name stands for two different contents."""
    ends = named.groupBy("name").agg(F.min(content).alias("least"), F.max(content).alias("most"))
    return not ends.where("least <> most").isEmpty()


def text_identity(docs: DataFrame, text: Column, bits: int = 64, block_bytes: int = BLOCK_BYTES) -> Column:
    """A column for ``docs`` that is equal for two rows exactly if their normalised texts are equal.

    This runs jobs over the texts to prove that the names are unambiguous.  ``bits`` is
    the width of each half of a name.
    """
    clean = normalised(text)
    for seed in count():
        blocks = _block_names(clean, seed, bits, block_bytes)
        names = F.transform(blocks, lambda b: b["name"])
        pairs = docs.where(F.octet_length(text) > block_bytes).select(
            F.explode(_pair_names(names, seed, bits)["pairs"]).alias("p")).select("p.*")
        if not _ambiguous(docs.select(F.explode(blocks).alias("b")).select("b.*"), F.col("block")) \
                and not _ambiguous(pairs, F.struct("left", "right")):
            return _once(_pair_names(names, seed, bits), lambda done: F.struct(done["blocks"], done["name"]))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the size of its group, whether it stays.

    Of equal texts the row with the smallest id stays; a null text is an empty one.  Rows
    that repeat an id and its text are all marked as staying.  A null id stays only if no
    other row has the text.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = text_identity(slim, F.col("text"))
    rows = saved(slim.select("id", key.alias("key"), F.sha2(normalised(F.col("text")), 256).alias("text_sha256")))
    groups = rows.groupBy("key").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "key").select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one whole row for each distinct text, that of the smallest id (null last)."""
    rows = docs.select(F.struct("*").alias("row"))
    key = text_identity(rows, F.col("row")[text_col])
    order = F.struct(F.col("row")[id_col].isNull(), F.col("row")[id_col])
    return rows.groupBy(key.alias("key")).agg(F.min_by("row", order).alias("row")).select("row.*")
