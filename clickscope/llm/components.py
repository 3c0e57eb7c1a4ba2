"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.common import saved


def _contract(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one, then its smaller neighbours too."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    hung = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
    moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
    return hung.join(lowest, "a").select(moved.alias("a"), F.col("low").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two bigint columns ``a`` and ``b``; order, repeats and self-links don't matter.
    Returns ``node`` and ``component``, the smallest node reachable from it, for all nodes but the
    smallest of each component.  The links stay distributed: each round writes the contracted
    links to the checkpoint folder, and only their count and checksum reach the driver.
    """
    links, before = saved(links.where("a <> b")), None
    while True:
        links = saved(_contract(links))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
