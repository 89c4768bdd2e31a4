"""Connected components of a graph of links, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    The component is the smallest node that links reach.  Each pass hangs the
    larger neighbours of every node, then its smaller ones, on the smallest
    node around it, until nothing changes: a number of passes that grows with
    the logarithm of the longest path.  The links are written to the session's
    checkpoint folder after each pass, so a lost executor costs one pass.
    A node with very many links is aggregated before the shuffle, and the join
    back to its neighbours can be split by adaptive execution.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        # Every node's smallest neighbour or itself; larger neighbours move there.
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Now b < a in each link; a node and its smaller neighbours move to the smallest.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct().checkpoint())
        # Unsigned sums of the links' hashes: equal only if no link changed.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())
