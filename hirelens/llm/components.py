"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.texts import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node, from links between the longs ``a`` and ``b``.

    Returns ``node`` and ``component``, the smallest node that can be reached.
    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones, to the smallest.  The number of rounds
    grows with the logarithm of the graph.  Each round starts from a stored
    table; nothing but its row count and checksum reaches the driver.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = store(tidy(links), "components")
    seen = state(current)
    while seen[0]:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                F.col("least").alias("b")))
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a")
        pairs = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", "least"))
        current = store(tidy(pairs), "components")
        now = state(current)
        if now == seen:
            break
        seen = now
    # Every node but the smallest of its component now points to that one.
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
