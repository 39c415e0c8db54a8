"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored


def to_smallest(links: DataFrame) -> DataFrame:
    """Every node with the smallest of itself and its neighbours; a hub's links are summed up before the shuffle."""
    return links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))


def large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or to the node itself."""
    both = links.union(links.select("other", "node"))
    least = to_smallest(both)
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these. Links lead from larger to smaller nodes."""
    least = to_smallest(links)
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", "least")).where("node > other")


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) of every node that has a link to another node.

    links holds node and other; direction, repeats and links of a node to itself do not matter. Large and
    small stars alternate until each component is one star around its smallest node, which takes a few
    rounds; links stay distributed, and each round's links are stored.
    """
    links = stored(
        links.where("node <> other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(),
        "links",
    )
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        state = now
        links = stored(small_star(large_star(links).distinct()).distinct(), "links")
