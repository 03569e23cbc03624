"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Gives every node of `edges` (a, b: long) the smallest node it is connected to.

    Returns (node, component), without the components' smallest nodes, which
    stand for themselves. Self-links, repeated and null edges have no effect;
    without edges the result is empty.

    Alternates two rewrites until nothing changes: each node links its larger
    neighbours to its smallest neighbour, then its smaller neighbours to the
    smallest of them. The number of rounds grows with the logarithm of the
    graph's size, not with the length of its longest chain.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    before = _digest(links)
    while before[0]:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        lowest = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "lowest")
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()
        large = stored(large, "links")
        lowest = stored(large.groupBy("high").agg(F.min("low").alias("m")), "lowest")
        small = large.join(lowest, "high").where("low <> m").select(F.col("low").alias("high"), F.col("m").alias("low"))
        links = stored(small.union(lowest).distinct(), "links")
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
