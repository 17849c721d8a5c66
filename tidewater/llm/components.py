"""Connected components of a table of links, by repeated contraction.

In each step every node points to the smallest of itself and its neighbours, pointers
are followed a few hops, and links are redrawn between the nodes pointed to. Chains
shrink several times per step, so a handful of steps suffice. Links, pointers and
labels stay in tables; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import persisted

HOPS = 2


def _distinct_links(links: DataFrame) -> DataFrame:
    return persisted(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a <> b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to over any number of
    ``links`` (``a``, ``b``). Only nodes with a link to another node are returned."""
    links = _distinct_links(links)
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    while not links.isEmpty():
        ends = links.select("a", "b").union(links.select("b", "a"))
        pointers = persisted(ends.groupBy("a").agg(F.min("b").alias("b"))
                             .select(F.col("a").alias("node"), F.least("a", "b").alias("up")))
        for _ in range(HOPS):
            above = pointers.select(F.col("node").alias("up"), F.col("up").alias("top"))
            pointers = persisted(pointers.join(above, "up").select("node", F.col("top").alias("up")))
        nodes = labels.join(pointers.select(F.col("node").alias("component"), "up"), "component", "left").select(
            "node", F.coalesce("up", "component").alias("component"))
        labels = persisted(nodes.union(pointers.join(labels, "node", "left_anti")))
        for end in ("a", "b"):
            links = links.join(pointers.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("up", end)
        links = _distinct_links(links)
    return labels
