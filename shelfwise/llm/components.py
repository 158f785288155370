"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved


def _towards_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest node among them and itself.

    With ``only_smaller`` the neighbours are those below the node, and the node is
    moved too; otherwise they are those above it.  Both keep the components.
    """
    if only_smaller:
        ends = links
    else:
        ends = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = ends.groupBy("a").agg(F.min("b").alias("least"))
    moved = ends.join(smallest, "a").withColumn("least", F.least("a", "least"))
    if only_smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smallest.select("a", F.col("least").alias("b"))
        )
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that a link (``a``, ``b``) names.

    Every round shortens the paths by half or more, so the number of rounds is
    about the logarithm of the longest path.  Each round is written, which cuts
    the lineage; only two sums come back to the driver.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = saved(_towards_smallest(_towards_smallest(links, only_smaller=False), only_smaller=True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    tops = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        tops.select("node", F.col("node").alias("component"))
    )
