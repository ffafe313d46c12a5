"""Mixing sources to target weights.

Targets come from capped water-filling: every source gets its share of the budget
by weight, sources above their cap are clamped to it, and what they leave is
shared again among the others, until none is above.

A source is then repeated as often as its target asks.  Whole repetitions take
every document; the fraction takes the first documents of a seeded shuffle, up to
the source's remaining words.  The shuffle is cut into slices by hash, whose sums
tell which slices are taken whole; only the one slice in which the target falls is
sorted, so that no task ever holds a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import saved

SLICE_ROWS = 50_000


def capped_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight).

    Targets add up to ``budget``, or to all caps where the caps don't reach it.
    """
    sources = saved(sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") <= F.col("weight") * F.lit(level)
        held, free, now = sources.agg(F.sum(F.when(over, F.col("cap"))), F.sum(F.when(~over, F.col("weight"))),
                                      F.count(F.when(over, 1))).first()
        if now == clamped or not free:
            break
        level, clamped = max(level, (budget - (held or 0.0)) / free), now
    return sources.withColumn("target", F.least(F.col("cap"), F.col("weight") * F.lit(level))
                              if free else F.col("cap").cast("double")).drop("cap")


def repetitions(docs: DataFrame, targets: DataFrame, source: Column, size: Column, order: Column,
                seed: int = 17) -> DataFrame:
    """Rows of (row, source_size, target, times): how often the mix takes each row of ``docs``.

    ``order`` tells documents apart and decides, with ``seed``, which of them make up a
    fraction; rows alike in it are next to each other.  Each source's words come within
    one document of its target.
    """
    rows = docs.select(F.struct("*").alias("row"), source.alias("source"), size.alias("size"),
                       F.xxhash64(F.lit(seed), order).alias("draw"))
    bits = max(0, math.ceil(math.log2(max(1, docs.count()) / SLICE_ROWS)))
    rows = rows.withColumn("slice", F.shiftright("draw", 63 - bits) if bits else F.lit(0).cast("long"))
    before = Window.partitionBy("source").orderBy("slice")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words")) \
        .withColumn("start", F.sum("words").over(before) - F.col("words"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = targets.withColumn("whole", F.floor(rate)) \
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    plan = saved(slices.alias("s").join(plan.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                 .select("s.*", "t.source_size", "t.target", "t.whole", "t.rest"))
    dealt = rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                 & (F.col("d.slice") == F.col("p.slice"))).select("d.*", "p.source_size", "p.target",
                                                                                  "p.whole", "p.rest", "p.start",
                                                                                  "p.words")
    cut = (F.col("start") < F.col("rest")) & (F.col("start") + F.col("words") > F.col("rest"))
    inside = Window.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.sum("size").over(inside) - F.col("size") / 2
    sliced = dealt.where(cut).withColumn("more", middle < F.col("rest"))
    whole = dealt.where(~cut).withColumn("more", F.col("start") < F.col("rest"))
    return whole.unionByName(sliced).select(
        "row", "source_size", "target", (F.col("whole") + F.col("more").cast("long")).alias("times"))


def source_targets(docs: DataFrame, source: Column, size: Column, weights: list[float], budget_ratio: float,
                   max_epochs: float) -> DataFrame:
    """Targets of all sources, weighted by the repeating list ``weights`` in code point order, null last.

    The sources share ``budget_ratio`` times the size of everything, and none is taken more
    than ``max_epochs`` times.
    """
    sources = docs.groupBy(source.alias("source")).agg(F.sum(size).alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = saved(sources.withColumn("weight", F.get(cycle, rank % len(weights))))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    return capped_targets(sources, budget_ratio * total, max_epochs)


def mix(docs: DataFrame, source: Column, size: Column, order: Column, weights: list[float], budget_ratio: float,
        max_epochs: float) -> DataFrame:
    """The documents, each as many times as the mix takes it; the columns stay as they are."""
    targets = source_targets(docs, source, size, weights, budget_ratio, max_epochs)
    taken = repetitions(docs, targets, source, size, order)
    return taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select("row.*")
