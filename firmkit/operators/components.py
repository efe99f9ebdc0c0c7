"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmkit.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of the links ``a`` - ``b``.

    Alternates two steps until the links no longer change: every node hands its
    larger neighbours to the smallest node it sees, then its smaller ones. Both
    keep the components as they are and turn long chains into stars within a few
    rounds, whatever the order of the nodes; there is no limit on rounds. Minima
    are aggregated before any shuffle, so a node with very many links does not
    gather them in one task. Links with a null end are ignored; equal nodes link
    a node to itself, which makes it a component.
    """
    links = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        # Larger neighbours of each node move to the smallest one around it.
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        alone = links.where("a = b")
        links = materialize(larger.unionByName(alone).distinct(), "links")
        # Smaller neighbours, and the node itself, move to the smallest among them.
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(smallest, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("low").alias("b")))).alias("link"))
        links = materialize(moved.select("link.*").where("a > b").unionByName(alone).distinct(), "links")
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if after == before:
            break
        before = after
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct().groupBy("node").agg(F.min("component").alias("component"))
