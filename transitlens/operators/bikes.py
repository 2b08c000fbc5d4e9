"""Bike rebalancing: donors for stations in need, next week's supply, and when a station's usual supply changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config
from transitlens.functions.geo import distance_m
from transitlens.functions.sequences import time_bucket
from transitlens.operators.kpis import is_low_supply


def nearest_bike_donors(bikes: DataFrame, low_supply: int = config.LOW_SUPPLY_BIKES) -> DataFrame:
    """Per poll, each station in low supply with the nearest station that has
    bikes to spare: more than ``low_supply`` and more than half its docks.

    A poll's stations come from one response, so its donors fit in an array
    next to each station in need; no pairs of stations become rows.
    """
    placed = bikes.where("lat IS NOT NULL AND lon IS NOT NULL")
    spare = (F.col("bikes_available") > low_supply) & (F.col("bikes_available") > F.col("docks_total") / 2)
    station = F.struct("pos", "bikepoint_id", "name", "bikes_available", "lat", "lon")
    polls = placed.groupBy("poll").agg(
        F.collect_list(F.when(is_low_supply(limit=low_supply), station)).alias("needs"),
        F.collect_list(F.when(spare, station)).alias("donors"),
    )

    def offer(donor: Column) -> Column:
        metres = distance_m(F.col("need.lat"), F.col("need.lon"), donor["lat"], donor["lon"])
        return F.struct(metres.alias("distance_m"), donor["pos"].alias("pos"), donor["bikepoint_id"].alias("id"),
                        donor["bikes_available"].alias("bikes"))

    nearest = polls.select("poll", "donors", F.explode("needs").alias("need")).withColumn(
        "nearest", F.array_min(F.transform("donors", offer)))
    return nearest.select("poll", "need.pos", "need.bikepoint_id", "need.name", "need.bikes_available",
                          F.col("nearest.id").alias("donor_id"), F.col("nearest.bikes").alias("donor_bikes"),
                          "nearest.distance_m")


def supply_reports(bikes: DataFrame) -> DataFrame:
    """Bike rows that say how many bikes a named station had."""
    return bikes.where("bikepoint_id IS NOT NULL AND bikes_available IS NOT NULL")


def supply_cutoff(reports: DataFrame, days: int = 7) -> DataFrame:
    """One row: the ``cutoff``, ``days`` before the latest report."""
    return reports.agg((F.max("timestamp") - F.make_dt_interval(F.lit(days))).alias("cutoff"))


def learn_supply(reports: DataFrame, prior_reports: float = 20.0) -> DataFrame:
    """A station's usual bikes at each hour of the day (``hours``) and overall
    (``mean_bikes``); the row without a station holds the mean of all.

    An hour's mean is drawn towards the station's mean as if that had been
    seen ``prior_reports`` times more, so few reports don't mislead.
    """
    hourly = reports.groupBy("bikepoint_id", F.hour("timestamp").alias("hour")).agg(
        F.sum("bikes_available").alias("bikes"), F.count(F.lit(1)).alias("n"))
    mean = F.sum("bikes") / F.sum("n")
    hours = F.map_from_entries(F.collect_list(F.struct("hour", F.struct("bikes", "n"))))
    stations = hourly.groupBy("bikepoint_id").agg(mean.alias("mean_bikes"), hours.alias("seen"))
    drawn = F.transform_values("seen", lambda _, h: (h["bikes"] + F.col("mean_bikes") * prior_reports) / (h["n"] + prior_reports))
    everywhere = hourly.agg(mean.alias("mean_bikes")).where("mean_bikes IS NOT NULL")
    return stations.select("bikepoint_id", "mean_bikes", drawn.alias("hours")).unionByName(everywhere, allowMissingColumns=True)


def forecast_supply(reports: DataFrame, model: DataFrame) -> DataFrame:
    """The bikes to expect at the station and time of each report, beside
    those it had.  Stations that the model doesn't know get the mean of all;
    an empty model forecasts nothing."""
    everywhere = model.where("bikepoint_id IS NULL").agg(F.max("mean_bikes")).scalar()
    known = model.where("bikepoint_id IS NOT NULL")
    usual = F.coalesce(F.try_element_at("hours", F.hour("timestamp")), F.col("mean_bikes"), everywhere)
    return (
        reports.join(known, "bikepoint_id", "left")
        .select("poll", "pos", "bikepoint_id", "timestamp", F.col("bikes_available").alias("actual_bikes"),
                F.when(usual > 0, usual).when(usual <= 0, 0.0).alias("forecast_bikes"))
        .where("forecast_bikes IS NOT NULL")
    )


def supply_shifts(bikes: DataFrame, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """Per station, the poll that best divides its history into two levels of
    available bikes, the mean of each part, and how clear the change is: 1 if
    both parts are constant, near 0 if the division explains little.

    Each part has at least two reports.  Of equally good divisions, up to a
    billionth of all variation, the earliest counts; stations whose two means are equal have none.

    A division is judged by counts and sums before and after it alone.  These
    run on from one time bucket to the next, so a station's history is never
    in one task as a whole.
    """
    reports = (
        bikes.where("bikepoint_id IS NOT NULL AND bikes_available IS NOT NULL")
        .groupBy("bikepoint_id", "poll")
        .agg(F.max_by(F.struct("timestamp", F.col("bikes_available").cast("bigint").alias("bikes")), "pos").alias("r"))
        .select("bikepoint_id", "poll", "r.timestamp", "r.bikes")
        .withColumn("bucket", time_bucket("timestamp", bucket_seconds))
    )
    station = Window.partitionBy("bikepoint_id")
    earlier = station.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = reports.groupBy("bikepoint_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bikes").alias("total"), F.sum(F.col("bikes") * F.col("bikes")).alias("squares"))
    buckets = buckets.select(
        "bikepoint_id", "bucket", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")),
        *(F.sum(c).over(station).alias(f"{c}_all") for c in ("n", "total", "squares"))).where("n_all >= 4")
    so_far = Window.partitionBy("bikepoint_id", "bucket").orderBy("timestamp", "poll").rowsBetween(Window.unboundedPreceding, -1)
    n = F.count(F.lit(1)).over(so_far) + F.col("n_before")
    total = F.coalesce(F.sum("bikes").over(so_far), F.lit(0)) + F.col("total_before")
    splits = reports.join(buckets, ["bikepoint_id", "bucket"]).select(
        "bikepoint_id", "poll", "timestamp", n.alias("n"), total.alias("total"), "n_all", "total_all", "squares_all"
    ).where((F.col("n") >= 2) & (F.col("n") <= F.col("n_all") - 2))

    # What a division takes off the variation, with whole numbers up to the last step.
    apart = (F.col("total") * F.col("n_all") - F.col("total_all") * F.col("n")).cast("double")
    gain = apart * apart / F.col("n") / (F.col("n_all") - F.col("n")) / F.col("n_all")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    variation = (whole("n_all") * whole("squares_all") - whole("total_all") * whole("total_all")).cast("double") / F.col("n_all")
    judged = splits.withColumns({"gain": gain, "variation": variation})
    best = judged.groupBy("bikepoint_id").agg(F.max("gain").alias("most"))
    chosen = judged.join(best, "bikepoint_id").where((F.col("most") > 0) & (
        (F.col("gain") == F.col("most")) | (F.col("most") - F.col("gain") < F.col("variation") * 1e-9)))
    first = chosen.groupBy("bikepoint_id").agg(
        F.min(F.struct("timestamp", "poll", "n", "total", "n_all", "total_all", "gain", "variation")).alias("s")).select("bikepoint_id", "s.*")
    return first.select(
        "bikepoint_id", F.col("poll").alias("shift_poll"), F.col("timestamp").alias("shift_time"), (F.col("total") / F.col("n")).alias("avg_before"),
        ((F.col("total_all") - F.col("total")) / (F.col("n_all") - F.col("n"))).alias("avg_after"), (F.col("gain") / F.col("variation")).alias("clarity"))
