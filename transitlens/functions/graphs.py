"""Connected parts of a graph, and the first of a chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.plans.workspace import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``group``, the smallest node it is connected with, for every
    node of the links ``a`` and ``b``; a link from a node to itself names a node alone.

    In each round every group moves to the smallest group that one of its nodes
    touches, and on to where that one moves, so that even a long chain soon is
    one group.  A node with very many links is only ever aggregated, and no
    table is gathered on the driver for a join.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = stored(both.select(F.col("a").alias("node")).distinct().withColumn("group", F.col("node")))
    while True:
        met = both.join(groups.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("met"))
        moves = stored(groups.join(met.hint("merge"), "node").groupBy("group").agg(F.min("met").alias("previous")).where("previous < group"))
        if moves.isEmpty():
            return groups
        goals = first_of_chain(moves.withColumnRenamed("group", "node")).select(F.col("node").alias("group"), "first")
        groups = stored(groups.join(goals.hint("merge"), "group", "left").select("node", F.coalesce("first", "group").alias("group")))


def first_of_chain(steps: DataFrame) -> DataFrame:
    """``node`` and ``first``, where the steps from ``node`` to ``previous`` lead in
    the end.  Each node has one step at most and no way leads back to itself.

    Each round doubles how far every node looks back.
    """
    ways = stored(steps.select("node", F.col("previous").alias("first")))
    while True:
        onward = ways.select(F.col("node").alias("first"), F.col("first").alias("next"))
        longer = ways.join(onward.hint("merge"), "first", "left").select("node", F.coalesce("next", "first").alias("first"), F.col("next").isNotNull().alias("moved"))
        longer = stored(longer)
        ways = longer.select("node", "first")
        if longer.where("moved").isEmpty():
            return ways
