"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest node.

    ``links`` has columns ``a`` and ``b`` of one type; direction, repeats and
    loops don't matter.  Each round every node follows the neighbour (or
    itself) that ranks first in an order drawn anew, and the links are redrawn
    between the nodes followed.  Their number falls by a constant factor a
    round on average, whatever the shape of the graph, so a chain of any
    length needs about log(n) rounds.  ``stored`` writes and rereads a table,
    which ends each round's lineage.
    """
    links = stored(links.select("a", "b").where("a is not null and b is not null and a != b"))
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.xxhash64("b", F.lit(len(rounds)))
        first = both.groupBy("a").agg(F.min(F.struct(rank.alias("rank"), F.col("b").alias("to"))).alias("first"))
        own = F.struct(F.xxhash64("a", F.lit(len(rounds))).alias("rank"), F.col("a").alias("to"))
        followed = stored(first.select(F.col("a").alias("node"), F.least(own, "first").getField("to").alias("to")))
        rounds.append(followed)
        to_a = followed.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        to_b = followed.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = links.join(to_a, "a").join(to_b, "b").where("to_a != to_b")
        ends = moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
        links = stored(ends.distinct())
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0]
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("to"), F.col("to").alias("next"))
        found = found.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))
    found = stored(found)
    least = found.groupBy("to").agg(F.min("node").alias("component"))
    return found.join(least, "to").select("node", "component")
