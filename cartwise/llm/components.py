"""Connected components of a large graph by alternating star contractions.

Every round replaces the links around a node by links to the smallest node it
knows.  Links stay in the cluster, each round is written to shared storage, and
the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows."""
    back = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    sides = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    known = sides.unionByName(back) if larger else sides
    least = known.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    moved = known.join(least, "node")
    if larger:
        moved = moved.where("other > node").select("low", F.col("other").alias("high"))
    else:
        own = least.select("low", F.col("node").alias("high"))
        moved = moved.select("low", F.col("other").alias("high")).unionByName(own)
    return moved.where("low <> high").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high")),
                           F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    Loops and repeated links are harmless; nodes without links do not appear.
    """
    pairs = links.where(F.col(a) != F.col(b))
    current = stored(pairs.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).distinct(), "links")
    before, now = None, _state(current)
    while now != before:
        current = stored(_star(_star(current, larger=True), larger=False), "links")
        before, now = now, _state(current)
    return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
