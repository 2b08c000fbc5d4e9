"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Links ``a`` to ``b``, turned so that each ``b`` that ``a`` has, and ``a`` itself, points
    to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    joined = links.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))).filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for each node of the links ``a``, ``b``.

    In turns, every node hands its larger neighbours to the smallest one it knows, then its
    smaller ones, until each component is a star around its smallest node.  Long chains
    shrink fast, and a node with very many links is only ever aggregated.
    """
    count = lambda some: some.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct().checkpoint()
    state = count(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _to_smallest(larger).checkpoint()
        now = count(links)
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state = now
