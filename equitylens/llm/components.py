"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitylens.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    that it reaches.

    Alternates large stars (every neighbour above a node moves to the smallest
    neighbour) and small stars (the same below it) until nothing moves.  Each
    step is a grouped minimum and a join; the number of links never grows.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    pairs = stored(pairs.distinct(), "links")
    seen, now = None, _signature(pairs)
    while seen != now:
        both = pairs.union(pairs.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        large = (
            both.where("component > node").join(least, "node")
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(
            F.explode(F.array(
                F.struct("node", F.col("least").alias("component")),
                F.struct(F.col("component").alias("node"), F.col("least").alias("component")),
            )).alias("link")
        )
        pairs = stored(small.select("link.*").where("node <> component").distinct(), "links")
        seen, now = now, _signature(pairs)
    return pairs.union(pairs.select("component", "component").distinct())
