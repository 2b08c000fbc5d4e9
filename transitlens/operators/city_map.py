"""Where the fleet moves and stands, on a map cut into squares."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.graphs import connected

#: Zoom levels of the tile map, from region to street.
ZOOMS = (8, 16)


def speed_map_tiles(pings: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Per zoom level and tile of the usual square web map: pings and their
    mean speed.  Places the map doesn't show are left out.

    Pings are summed up in the finest tiles, the only step that reads them;
    those sums are added up to the coarser tiles, each of which holds four of the next level.
    """
    finest = zooms[1]
    shown = pings.where((F.abs("latitude") <= 85) & (F.col("longitude") >= -180) & (F.col("longitude") < 180))
    north = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(north) + 1 / F.cos(north)) / math.pi) / 2
    tiles = shown.groupBy(F.floor(across * 2 ** finest).alias("x"), F.floor(down * 2 ** finest).alias("y")).agg(
        F.count(F.lit(1)).alias("pings"), F.sum("speed_kmh").alias("total"), F.count("speed_kmh").alias("speeds"))
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(zooms[0]), F.lit(finest))))
    up = F.col("zoom") - finest
    return levels.groupBy("zoom", *(F.floor(F.col(c) * F.pow(F.lit(2.0), up)).alias(c) for c in ("x", "y"))).agg(
        F.sum("pings").alias("pings"), F.try_divide(F.sum("total"), F.sum("speeds")).alias("avg_speed"))


def _thousandths(degrees: str) -> Column:
    """A coordinate in whole thousandths, rounded down, as its decimal digits
    show it; doubles would put some places just below the line."""
    return F.floor(F.col(degrees).cast("decimal(38,30)") * F.lit(1000).cast("decimal(4,0)")).cast("bigint")


def stop_hotspots(pings: DataFrame, least_vehicles: int = 2) -> DataFrame:
    """Connected areas of the map where several vehicles stood still.

    A cell, a thousandth of a degree each way, is busy if pings of at least
    ``least_vehicles`` vehicles stood there.  Busy cells that touch, also at
    a corner, are one hotspot.  ``pings`` should be cleaned and
    de-duplicated; they are summed up by cell and vehicle first.
    """
    standing = pings.where("speed_kmh = 0").groupBy(
        F.struct(_thousandths("latitude").alias("lat"), _thousandths("longitude").alias("lon")).alias("cell"), "vehicle_id"
    ).agg(F.count(F.lit(1)).alias("pings"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")).checkpoint()
    busy = standing.groupBy("cell").agg(F.count("vehicle_id").alias("n")).where(F.col("n") >= least_vehicles).select("cell").checkpoint()

    # A cell links to itself and to four of its eight neighbours; the others link back.
    sides = F.array(*(F.struct((F.col("cell.lat") + a).alias("lat"), (F.col("cell.lon") + b).alias("lon"))
                      for a, b in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    links = busy.select(F.col("cell").alias("a"), F.explode(sides).alias("b")).join(
        busy.select(F.col("cell").alias("b")).hint("merge"), "b", "left_semi")
    areas = connected(links.select("a", "b")).withColumnRenamed("node", "cell")

    by_vehicle = standing.join(areas.hint("merge"), "cell").groupBy("group", "vehicle_id").agg(
        *(F.sum(c).alias(c) for c in ("pings", "latitude", "longitude")))
    sizes = areas.groupBy("group").agg(F.count(F.lit(1)).alias("cells"))
    return by_vehicle.groupBy("group").agg(
        F.sum("pings").alias("standing_pings"), F.count("vehicle_id").alias("vehicles"),
        (F.sum("latitude") / F.sum("pings")).alias("latitude"), (F.sum("longitude") / F.sum("pings")).alias("longitude")
    ).join(sizes, "group").select(F.col("group.lat").alias("cell_lat"), F.col("group.lon").alias("cell_lon"), "cells",
                                  "standing_pings", "vehicles", "latitude", "longitude")
