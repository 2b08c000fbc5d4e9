"""How many vehicles reach each zone, from small daily summaries.

The summary of a zone and day is a sketch of its vehicle ids, about 16 kB at
most, which can be merged with others.  A window of any length is read from
the days' sketches alone; pings are read once, when they land.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans.workspace import ensure_checkpoint_root

#: Logarithm of a sketch's size; 14 gives estimates about 0.8% off.
SKETCH_SIZE = 14


def add_to_reach(spark: SparkSession, pings: DataFrame, path: str) -> None:
    """Add cleaned ``pings`` to the sketches stored at ``path`` by day.

    Only the days that these pings fall on are read and replaced, so late
    pings cost little; adding a ping again changes nothing.
    """
    ensure_checkpoint_root(spark)
    days = pings.groupBy("location", F.to_date("timestamp").alias("day")).agg(F.hll_sketch_agg("vehicle_id", SKETCH_SIZE).alias("vehicles"))
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        pass
    else:
        days = days.checkpoint()
        stored = stored.join(days.select("day").distinct(), "day", "left_semi").select(days.columns)
        days = stored.union(days).groupBy("location", "day").agg(F.hll_union_agg("vehicles").alias("vehicles")).checkpoint()
    days.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def vehicles_in_windows(reach: DataFrame, windows: Sequence[int] = (7, 30)) -> DataFrame:
    """Per zone and date, from the first to the last day of ``reach``: about how
    many vehicles were there on that date and the days before, ``windows`` days in all."""
    last = reach.agg(F.max("day")).scalar()
    longest = max(windows)
    # Each day's sketch counts for that day and those after it.
    onward = F.sequence("day", F.least(F.date_add("day", longest - 1), last))
    counted = reach.select("location", "vehicles", F.col("day").alias("of"), F.explode(onward).alias("day"))
    dates = reach.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    every = reach.select("location").distinct().withColumn("days", F.lit(1)).join(
        dates.groupBy(F.lit(1).alias("days")).agg(F.collect_list("day").alias("dates")), "days").select("location", F.explode("dates").alias("day"))

    def estimate(days: int):
        near = F.when(F.datediff("day", "of") < days, F.col("vehicles"))
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(near)), F.lit(0)).alias(f"vehicles_{days}d")

    return counted.unionByName(every, allowMissingColumns=True).groupBy("location", "day").agg(*(estimate(days) for days in windows))
