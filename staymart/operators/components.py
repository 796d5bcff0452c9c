"""Connected components by alternating star operations.

Each round replaces the links of a graph by shorter ones with the same components. A large
star links every node's greater neighbours to the smallest node around it; a small star does
so for the smaller ones. Links end up as stars around the smallest node of each component,
after a number of rounds that grows with the logarithm of the graph's size, also for long
chains.

A round is grouped minima, merged before the shuffle, and joins of links with them. Every
round's links are checkpointed, so the plan does not grow and a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _relink(links: DataFrame, around: DataFrame) -> DataFrame:
    """Link each ``b`` of ``links`` to the smallest neighbour of its ``a``.

    The minima are stored first: the join then shuffles both of its sides itself, and only
    such joins have the links of a hot node split over several tasks.
    """
    lowest = around.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
    return (links.join(lowest, "a").select(F.col("b").alias("a"),
                                           F.least("a", "low").alias("b"))
            .where(F.col("a") != F.col("b")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _relink(both.where(F.col("b") > F.col("a")), both).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("b"))
    return _relink(links, links).unionByName(lowest).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Label the nodes of a graph with the smallest node of their component.

    ``links`` has two columns of one type; each row with both values joins them. Returns
    ``node, component`` for every node that has a link to a smaller or greater one; a node
    that is alone is its own component and gets no row.
    """
    first, second = links.columns
    current = (links.where(F.col(first) != F.col(second))
               .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
               .distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        state = tuple(state.first())
        if state == seen:
            break
        seen = state
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("b").alias("node")).distinct()
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of the ``left`` values that share ``right`` values: left, component.

    Every row with both values is an edge between the two kinds of node. Each right node
    links its left nodes to the smallest of them, so no pairs are formed.
    """
    pairs = (edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
             .select(left, right).distinct())
    lowest = pairs.groupBy(right).agg(F.min(left).alias("lowest"))
    found = smallest_reachable(pairs.join(lowest, right).select(left, "lowest"))
    return (pairs.select(left).distinct().join(found, F.col(left) == F.col("node"), "left")
            .select(left, F.coalesce("component", left).alias("component")))
