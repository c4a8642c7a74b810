"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstats.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``): the smallest node it is connected to.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to its smallest neighbour, then every smaller one.  The number of
    links never grows, a hub's smallest neighbour is found by partial
    aggregation, and a few rounds suffice (they grow with the logarithm of the
    longest chain).  Links stay on the executors; only a checksum of them
    comes to the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = _settled(links)
    while True:
        links, after = _settled(_to_smallest(_to_smallest(links, larger=True), larger=False))
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = materialise(links)
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """``links`` run from a larger node ``a`` to a smaller one ``b``, and so do the results."""
    ends = links.union(links.select("b", "a")) if larger else links
    least = ends.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("hub"), F.least("a", "least").alias("least"))
    near = ends.join(least, F.col("a") == F.col("hub"))
    if larger:
        out = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = near.select("b", "least").union(least.select("hub", "least"))
        out = out.toDF("a", "b")
    return out.where("a != b").distinct()
