"""Connected components of a graph that is too large for one machine.

In every round each node picks its smallest neighbour, or itself, and all nodes
are merged into what they picked. The graph shrinks until no link is left; the
picks are then followed from the last round back to the first. From the third
round on nodes are compared by a hash, so long chains of rising ids shrink as
fast as anything else. Each round's tables are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.llm.staging import staged

_PLAIN_ROUNDS = 2


def _order(node: Column, round_number: int) -> Column:
    return node if round_number < _PLAIN_ROUNDS else F.xxhash64(node, F.lit(round_number))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``-``b``; a component is named by its smallest node.

    Repeated links, links in both directions and links of a node to itself change nothing. NULL ends are ignored.
    """
    nodes = links.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    edges = staged(nodes.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    picks: list[DataFrame] = []
    remaining = edges
    while not picks or not remaining.isEmpty():
        number = len(picks)
        ways = remaining.select("a", "b").union(remaining.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = ways.groupBy("a").agg(F.min(F.struct(_order(F.col("b"), number).alias("order"), "b")).alias("best"))
        own = F.struct(_order(F.col("a"), number).alias("order"), F.col("a").alias("b"))
        picks.append(staged(smallest.select(F.col("a").alias("node"), F.least("best", own).b.alias("up")), "picks"))
        up_a = picks[-1].select(F.col("node").alias("a"), F.col("up").alias("up_a"))
        up_b = picks[-1].select(F.col("node").alias("b"), F.col("up").alias("up_b"))
        merged = remaining.join(up_a, "a").select("b", "up_a").join(up_b, "b").filter("up_a <> up_b")
        remaining = staged(merged.select(F.least("up_a", "up_b").alias("a"), F.greatest("up_a", "up_b").alias("b")).distinct(), "links")
    top = picks.pop()
    while picks:
        higher = top.select(F.col("node").alias("up"), F.col("up").alias("higher"))
        top = staged(picks.pop().join(higher, "up", "left").select("node", F.coalesce("higher", "up").alias("up")), "picks")
    names = staged(top.groupBy("up").agg(F.min("node").alias("component")), "names")
    return top.join(names, "up").select("node", "component")
