"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeeline.llm.sharing import settled


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step is
    a grouped minimum and a join, so a node with very many links is combined
    before the shuffle and split in the join. The number of steps grows with the
    logarithm of the number of nodes, whatever the length of the chains.
    """
    state = settled(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    mark = _mark(state)
    while mark[0]:
        both = state.union(state.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        state = settled(larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(least).distinct())
        before, mark = mark, _mark(state)
        if before == mark:
            break
    return (nodes.join(state.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _mark(state: DataFrame) -> tuple:
    return tuple(state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
