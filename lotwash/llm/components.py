"""Connected components of a link table, entirely as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwash.llm.frames import durable


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node `a`, the smallest of itself and the nodes `b` it is linked to."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _settled(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b: bigint); component is its smallest node.

    Alternates two rewiring steps until the links form stars: every larger neighbour of a
    node is tied to the node's smallest neighbour, then every smaller one is. Each step is
    a grouped minimum (combined before the shuffle, so a node with a third of all links
    sends one row per task) and a join that adaptive execution can split. The rounds grow
    with the logarithm of the longest chain. An empty table gives an empty result; links
    from a node to itself and repeated links have no effect; null ends are left out.
    """
    stars = durable(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _settled(stars)
    while state[0]:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        raised = (both.where("b > a").join(_smallest_neighbour(both), "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _smallest_neighbour(raised)
        lowered = raised.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = durable(lowered.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        before, state = state, _settled(stars)
        if state == before:
            break
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
