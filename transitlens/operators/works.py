"""Road works seen together: neighbours in time and place, and works that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.geo import join_near
from transitlens.functions.graphs import first_of_chain
from transitlens.functions.sequences import time_bucket


def works_that_coincide(road: DataFrame, places: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Pairs of disruptions at most ``radius_m`` apart that polls listed together:
    their distance, the number of such polls and the times of the first and last.

    Only neighbours are paired, before any poll is looked at; disruptions
    without a place in ``places`` have none.
    """
    here = places.select("disruption_id", "lat", "lon")
    points = here.select(F.col("disruption_id").alias("disruption_a"), F.col("lat").alias("latitude"), F.col("lon").alias("longitude"))
    pairs = join_near(points, here.withColumnRenamed("disruption_id", "disruption_b"), radius_m).where(
        "disruption_a < disruption_b").select("disruption_a", "disruption_b", "distance_m")
    listed = road.where("disruption_id IS NOT NULL").select("disruption_id", "poll", "timestamp").distinct()
    first = pairs.join(listed.withColumnRenamed("disruption_id", "disruption_a"), "disruption_a")
    both = first.join(listed.select(F.col("disruption_id").alias("disruption_b"), "poll"), ["disruption_b", "poll"])
    return both.groupBy("disruption_a", "disruption_b").agg(
        F.first("distance_m").alias("distance_m"), F.count(F.lit(1)).alias("polls_together"),
        F.min("timestamp").alias("first_together"), F.max("timestamp").alias("last_together"))


def reissued_disruptions(road: DataFrame, places: DataFrame, within_days: float = 7.0, radius_m: float = 1000.0,
                         text_change: float = 0.2) -> DataFrame:
    """Disruptions that continue an earlier one under a new id, with that one
    and the first of the chain.

    The earlier one must have been listed last before the later one appeared,
    by ``within_days`` at most, be within ``radius_m``, and have comments of
    which at most the share ``text_change`` was edited.  Disruptions are only
    compared within neighbouring cells of the map and periods; comments whose
    lengths differ too much aren't compared at all.
    """
    seen = road.where("disruption_id IS NOT NULL").groupBy("disruption_id").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.max_by("comments", F.struct("timestamp", "poll", "pos")).alias("comments"))
    period = round(within_days * 86400)
    known = seen.where("comments IS NOT NULL").join(places.select("disruption_id", "lat", "lon"), "disruption_id").checkpoint()
    ended = known.select(F.col("disruption_id").alias("previous_id"), "last_seen", F.col("comments").alias("before"), "lat", "lon",
                         F.explode(F.array(time_bucket("last_seen", period), time_bucket("last_seen", period) + 1)).alias("period"))
    began = known.select("disruption_id", "first_seen", "comments", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                         time_bucket("first_seen", period).alias("period"))
    later = F.timestamp_diff("MICROSECOND", F.col("last_seen"), F.col("first_seen"))
    longer = F.greatest(F.length("comments"), F.length("before"))
    near = join_near(began, ended, radius_m, on=["period"]).where(
        (later > 0) & (later <= within_days * 86400e6) & (F.abs(F.length("comments") - F.length("before")) <= text_change * longer))
    edits = near.withColumn("edits", F.levenshtein("comments", "before")).where(F.col("edits") <= text_change * longer)
    best = edits.groupBy("disruption_id").agg(F.min(F.struct(later.alias("pause"), "edits", "previous_id")).alias("best"))
    best = best.select("disruption_id", "best.previous_id").checkpoint()
    firsts = first_of_chain(best.select(F.col("disruption_id").alias("node"), F.col("previous_id").alias("previous")))
    origin = seen.select(F.col("disruption_id").alias("first"), F.col("first_seen").alias("original_first_seen"))
    return best.join(firsts.join(origin, "first"), F.col("node") == F.col("disruption_id")).select(
        "disruption_id", "previous_id", F.col("first").alias("original_id"), "original_first_seen")
