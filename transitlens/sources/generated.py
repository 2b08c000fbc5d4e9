"""Generated tables: integer ranges, small row lists and sample GPS pings.

The sample pings follow the shape of the fleet feed (one second apart,
latitude 51.3-51.7, longitude -0.4-0.2, speed 0-80 km/h, vehicle ids
VEH_1000-VEH_9999, one of four cities).  Every value is a hash of the row
id and a seed, so the table is the same whatever the number of partitions,
and it is generated by the executors, never on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# City names of the sample pings.
SAMPLE_CITIES = ("London", "Manchester", "Birmingham", "Leeds")


def range_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Integers ``start`` .. ``end - 1`` in column ``id``."""
    return spark.range(start, end)


def range_sum(numbers: DataFrame, column: str = "id") -> DataFrame:
    """Sum of a numeric column; 0 for no rows."""
    return numbers.agg(F.coalesce(F.sum(column), F.lit(0)).alias("sum"))


def table_from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table from a list of rows with a declared schema."""
    return spark.createDataFrame(rows, schema)


def _unit(tag: str, seed: int) -> Column:
    """A value in [0, 1) from the hash of (id, seed, tag)."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)


def generate_gps_pings(spark: SparkSession, n: int, seed: int = 42,
                       start: dt.datetime = dt.datetime(2026, 3, 2)) -> DataFrame:
    """``n`` sample pings one second apart from ``start``."""
    cities = F.array(*[F.lit(c) for c in SAMPLE_CITIES])
    city = F.element_at(cities, (F.floor(_unit("city", seed) * len(SAMPLE_CITIES)) + 1).cast("int"))
    ts = F.timestamp_add("SECOND", F.col("id"), F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    return spark.range(n).select(
        F.col("id").alias("ping_id"),
        ts.alias("timestamp"),
        F.round(F.lit(51.3) + _unit("lat", seed) * 0.4, 6).alias("latitude"),
        F.round(F.lit(-0.4) + _unit("lon", seed) * 0.6, 6).alias("longitude"),
        F.round(_unit("speed", seed) * 80.0, 2).alias("speed_kmh"),
        F.concat(F.lit("VEH_"), (F.floor(_unit("vehicle", seed) * 9000) + 1000).cast("string")).alias("vehicle_id"),
        city.alias("location"),
        ts.alias("received_at"),
    )
