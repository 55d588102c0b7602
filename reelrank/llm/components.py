"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.workspace import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has a link to another.

    ``links`` has the long columns ``a`` and ``b``, in any order and number; a
    component is named by its smallest node.  Each round first links every
    node's larger neighbours to its smallest neighbour, then its smaller ones,
    until each component is a star around its smallest node; the number of
    rounds grows with the logarithm of the longest chain.  A round is stored,
    so neither the plan nor the loss of an executor grows with the rounds.
    Both sides of each join are stored too: then adaptive execution can split
    the links of a node that has a large share of them.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = stored(up.distinct(), "links")
        lowest = stored(up.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        down = up.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(down.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """A summary that stays the same only when the links do."""
    return tuple(edges.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(a, b) % 1000003)")).first())
