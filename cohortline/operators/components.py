"""Connected components of a graph that is held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.sources.scratch import Scratch


def _signature(edges: DataFrame):
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``links`` (``a``, ``b``, numbers or strings) connect it with.

    Only nodes that have a link to another are listed. In turn, every node's larger and smaller neighbours are
    attached to the smallest node of its neighbourhood, until nothing changes; that takes a number of passes that
    grows with the logarithm of the longest chain. No neighbourhood is gathered in one place.
    """
    edges = scratch.keep(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                      F.least("a", "b").alias("root")).distinct())
    before = _signature(edges)
    while True:
        both = edges.union(edges.select("root", "node"))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.where("root > node").join(smallest, "node")
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = scratch.keep(smaller.union(low.select("node", F.col("low").alias("root")))
                             .where("node <> root").distinct())
        now = _signature(edges)
        if now == before:
            return edges.union(edges.select("root", "root").distinct())
        before = now
