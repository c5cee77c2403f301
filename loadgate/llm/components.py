"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.common import join_groups, stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component: columns ``node``, ``root``, for nodes that have a link.

    ``links`` has columns ``a`` and ``b``. Every round links each node's larger
    neighbours to its smallest one and then its smaller neighbours to their
    smallest one, until each component is a star around its root. The number of
    rounds grows with the logarithm of the longest chain. Each round is a stored
    table; only its row count and checksum reach the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter(
        "node != root").distinct(), "links")
    state = _checksum(edges)
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.min("near").alias("least"))
        smallest = smallest.select("node", F.least("node", "least").alias("least"))
        larger = both.join(smallest, "node").filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")).select("e.*")
        edges = stored(smaller.filter("node != root").distinct(), "links")
        before, state = state, _checksum(edges)
        if before == state:
            return edges.union(edges.select("root", "root").distinct())


def first_of_groups(nodes: DataFrame, key: str, roots: DataFrame) -> DataFrame:
    """Each node's group as the smallest ``first`` of its component, in a stored table (``key``, ``first``, ``n_rows``).

    ``nodes`` has each ``key`` once with those columns; ``roots`` is the result
    of :func:`components`. A node without a link is its own group.
    """
    linked = stored(nodes.join(roots, nodes[key] == roots.node).select(key, "root", "first"), "linked-nodes")
    firsts = stored(linked.groupBy("root").agg(F.min("first").alias("group_first"), F.count("*").alias("n_linked")), "group-firsts")
    groups = join_groups(linked.select(key, "root"), firsts, "root", "n_linked").select(key, "group_first")
    return stored(nodes.join(groups, key, "left").select(key, F.coalesce("group_first", "first").alias("first"), "n_rows"), "node-groups")


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first())
