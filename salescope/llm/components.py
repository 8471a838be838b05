"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.lineage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Links (a, b) to one row (node, root) per linked node but the roots
    themselves; root is the component's smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are linked to the smallest node it
    knows.  Minima are aggregated before the shuffle and joined back, so a node
    with very many links is never gathered in one task.
    """
    now = stored(_pairs(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))))
    state = _state(now)
    while True:
        both = now.union(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        lowest = lowest.select("node", F.least("node", "low").alias("low"))
        large = stored(_pairs(both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))))
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        now = stored(_pairs(small.union(lowest.select("node", F.col("low").alias("root")))))
        before, state = state, _state(now)
        if before == state:
            return now


def _pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where("node <> root").distinct()


def _state(pairs: DataFrame):
    mark = F.xxhash64("node", "root").cast("decimal(20,0)")
    return pairs.agg(F.count(F.lit(1)), F.sum(mark)).first()
