"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Nodes are hung on their smallest neighbour, first those above a node and then those
    below it, until the edges form stars.  The number of rounds grows with the logarithm
    of the longest path, and a node with any number of neighbours is split by its edges.
    """
    edges = saved(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .where("high <> low").distinct())
    state = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = seen
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        hung = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        edges = saved(hung.join(lowest, "high").select(F.explode(F.array(
            F.struct(F.col("high"), F.col("least").alias("low")),
            F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("edge"))
            .select("edge.*").where("high <> low").distinct())


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For places 0..n-1 joined by pairs, the smallest place that each one is connected with."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        if np.array_equal(before, root):
            break
    return root
