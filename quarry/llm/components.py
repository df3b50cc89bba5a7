"""Connected components of a link table, wholly as joins and aggregates.

Alternating large-star and small-star steps turn any graph into one star per
component, whose centre is the smallest node. No step gathers a component or
a node's links in one task: minima are partial aggregates, and the table of
minima is checkpointed, so that adaptive execution can split the join on a
node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint


def _star(links: DataFrame, minima_of: DataFrame) -> DataFrame:
    """Tie every node of ``links`` (node, other) to the smallest node around ``node``."""
    minima = checkpoint(minima_of.groupBy("node").agg(F.min("other").alias("low"))
                        .select("node", F.least("node", "low").alias("low")))
    return links.join(minima, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _digest(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, a table of two long columns.

    ``component`` is the smallest node that is reachable. Repeated links, both
    directions and links from a node to itself are allowed; rows with a null
    are ignored. An empty table gives an empty result.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = checkpoint(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                       .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = _digest(links)
    while before[0]:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both.filter("other > node"), both)
        large = checkpoint(large.filter("node != other").distinct())
        small = _star(large, large).union(_own_minimum(large))
        links = checkpoint(small.filter("node != other").distinct())
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select("node", F.col("other").alias("component")).union(
        links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())


def _own_minimum(links: DataFrame) -> DataFrame:
    """Each node with a smaller neighbour, tied to the smallest one."""
    return links.groupBy("node").agg(F.min("other").alias("other"))
