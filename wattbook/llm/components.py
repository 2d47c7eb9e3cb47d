"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of
    ``links`` (``a``, ``b``) that is not a root itself.

    Each round hangs the larger neighbours of every node, then the smaller ones, on
    the smallest. So each component shrinks to a star in about as many rounds as the
    logarithm of its size. Every round is written out, which keeps the plan short.
    """
    stars = saved(
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        # Larger neighbours of every node go to the smallest node around it ...
        both = stars.union(stars.select("root", "node"))
        smallest = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(smallest, "node").filter("root > node").select(
            F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
        # ... and then so do the smaller ones, with the node itself.
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node")
        stars = saved(
            smaller.select(F.explode(F.array("node", "root")).alias("node"),
                           F.col("least").alias("root")).filter("node != root").distinct(),
            "links")
