"""Connected components of a distributed edge list.

Alternating star contraction: in turn, every node's larger neighbours and its
smaller neighbours are linked to the smallest node it knows, until every node
hangs directly on the smallest node of its component.  Each step is a grouped
minimum and a join, so no neighbourhood is ever gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import stored


def _splittable(groups: DataFrame) -> DataFrame:
    """Stores a grouped table, so that a join on the same key can split a node with very many links."""
    return stored(groups, "least-neighbours")


def _large_star(edges: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.select(F.col("high").alias("node"), F.col("low").alias("next"))
    least = _splittable(both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least")))
    return (both.filter("next > node").join(least, "node")
            .select(F.col("next").alias("high"), F.col("least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    least = _splittable(edges.groupBy("high").agg(F.min("low").alias("least")))
    moved = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of each node that ``edges`` (a, b: any order, repeats and
    loops allowed, pairs with a null ignored) links to another: node and
    component, its smallest member.  Single nodes are absent; without edges
    the result is empty."""
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                   .distinct(), "edges")
    state = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "edges")
        # Each star's sum of links settles once no edge moves any more.
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if sums == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = sums
