"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimweave.session import cut


# The links of one node are spread over so many tasks.
SPREAD = 16


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """``links`` with the ``least`` neighbour of their node, however many links a node has."""
    dealt = links.withColumn("salt", F.pmod(F.xxhash64("root"), F.lit(SPREAD)).cast("int"))
    copied = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return dealt.join(copied, ["node", "salt"])


def _digest(links: DataFrame) -> tuple:
    mixed = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(mixed)).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node but the roots; a root is its component's least node.

    ``links`` has the columns ``node`` and ``root``, in any order.  Each round
    links the greater neighbours of every node to its least neighbour, then
    the lesser ones, until nothing changes.  The number of rounds grows with
    the logarithm of the longest chain, and no group is gathered in one place.
    """
    links = cut(links.where("node != root").distinct())
    before = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        greater = (
            _with_least(both.where("root > node"), least)
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .distinct()
        )
        least = greater.groupBy("node").agg(F.min("root").alias("least"))
        lesser = _with_least(greater, least).where("root != least")
        links = cut(
            least.select("node", F.col("least").alias("root"))
            .unionByName(lesser.select(F.col("root").alias("node"), F.col("least").alias("root")))
            .distinct()
        )
        after = _digest(links)
        if after == before:
            return links
        before = after
