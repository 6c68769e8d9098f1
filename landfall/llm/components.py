"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import settled


def _point_to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Relink each node's neighbours to the smallest of them and the node itself.

    ``larger_only`` moves the neighbours above the node (edges seen from both ends);
    otherwise the node itself and its neighbours below it move.
    """
    if larger_only:
        seen = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        seen = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = seen.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.withColumn("low", F.least("low", "node"))
    moved = seen.join(lowest, "node")
    if larger_only:
        out = moved.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        own = lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        out = moved.select(F.col("other").alias("a"), F.col("low").alias("b")).union(own)
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list with the smallest node that it can reach.

    ``edges`` has two long columns; order, repeats and self-links don't matter.
    Returns ``node, component`` for each node that has an edge to another one, so
    an empty list gives an empty table. The two relinking steps alternate until
    nothing moves, which takes a logarithmic number of passes. Nothing but two
    sums reaches the driver.
    """
    now = settled(edges.toDF("a", "b").where("a <> b").distinct())
    before = None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before or sums[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = sums
        now = settled(_point_to_smallest(_point_to_smallest(now, larger_only=True), larger_only=False))
