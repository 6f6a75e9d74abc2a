"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.operators.materialize import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Move every node's larger (or smaller) neighbours to the smallest node it knows."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else (
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    moved = both.join(least, "a")
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b")))
    return moved.where("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every node that has a link (a, b).

    Each round at least shortens every path to the root; the loop ends when a round
    changes nothing.  A component's smallest node itself has no row.
    """
    state = None
    while True:
        links = materialize(_star(_star(links, True), False), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
