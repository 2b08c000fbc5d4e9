"""Speed statistics over GPS pings from fleet vehicle trackers.

``gps_pings`` is the largest table and is skewed: one shared default
vehicle id and one zone carry a large share of the rows.  Grouped
statistics use aggregates that Spark combines map-side, so a hot group
costs one partial row per task; the one sequence operator (sessions) uses
bucketed windows.  Queries "over pings as stored" count every landed copy;
the others first remove repeated deliveries with :func:`dedup_pings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config
from transitlens.functions.sequences import adaptive_width_seconds, time_bucket
from transitlens.functions.values import pct, round2

PING_VALUES = ("timestamp", "latitude", "longitude", "speed_kmh", "vehicle_id", "location")


def gps_project(gps: DataFrame) -> DataFrame:
    """The columns an analyst reads: time, vehicle, zone and speed."""
    return gps.select("timestamp", "vehicle_id", "location", "speed_kmh")


def speed_alerts(gps: DataFrame, limit: float = config.SPEED_LIMIT_KMH) -> DataFrame:
    """Pings strictly faster than ``limit`` km/h (the predicate reaches the
    Parquet scan)."""
    return gps.where(F.col("speed_kmh") > F.lit(limit))


def speed_alerts_sample(gps: DataFrame, n: int = 10, limit: float = config.SPEED_LIMIT_KMH) -> DataFrame:
    """The ``n`` earliest speed alerts by (timestamp, ping_id, received_at),
    ranked 1..n; planned as a top-k, not a full sort."""
    order = [F.col("timestamp"), F.col("ping_id"), F.col("received_at")]
    top = speed_alerts(gps, limit).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "timestamp", "vehicle_id", "location", "speed_kmh")


def gps_describe(gps: DataFrame) -> DataFrame:
    """count, mean, stddev (sample), min and max of speed, latitude and
    longitude over non-NULL values, as DOUBLE, in one pass."""
    cols = ("speed_kmh", "latitude", "longitude")
    stats = {
        "count": lambda c: F.count(c).cast("double"),
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    one = gps.agg(*[fn(c).alias(f"{name}__{c}") for name, fn in stats.items() for c in cols])
    rows = [F.struct(F.lit(name).alias("summary"), *[F.col(f"{name}__{c}").cast("double").alias(c) for c in cols])
            for name in stats]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def avg_speed_by_location(gps: DataFrame) -> DataFrame:
    """Per exact zone (NULL its own group): mean speed and the number of
    pings with a vehicle id, fastest zone first."""
    return (
        gps.groupBy("location")
        .agg(F.avg("speed_kmh").alias("avg_speed"), F.count("vehicle_id").alias("vehicle_count"))
        .orderBy(F.col("avg_speed").desc())
    )


def speed_stats_by_location(gps: DataFrame) -> DataFrame:
    """Per exact zone: mean, minimum and maximum speed and the number of
    pings with a speed."""
    return gps.groupBy("location").agg(
        F.avg("speed_kmh").alias("avg_speed"),
        F.min("speed_kmh").alias("min_speed"),
        F.max("speed_kmh").alias("max_speed"),
        F.count("speed_kmh").alias("count"),
    )


SPEED_SUMMARY_SQL = """
SELECT location,
       COUNT(*) AS total_records,
       ROUND(AVG(speed_kmh), 2) AS avg_speed,
       MAX(speed_kmh) AS max_speed
FROM {gps}
GROUP BY location
ORDER BY avg_speed DESC
"""


def speed_summary_sql(gps: DataFrame) -> DataFrame:
    """Per zone through Spark SQL: records, mean speed to two places and
    maximum speed, by the rounded mean descending."""
    return gps.sparkSession.sql(SPEED_SUMMARY_SQL, gps=gps)


def mean_speed_by_location(gps: DataFrame) -> DataFrame:
    """Mean speed per exact zone, in zone order (NULL first)."""
    return gps.groupBy("location").agg(F.avg("speed_kmh").alias("avg_speed")).orderBy(
        F.col("location").asc_nulls_first()
    )


def distinct_locations(gps: DataFrame) -> DataFrame:
    """Number of distinct zone values; NULL counts as one value."""
    return gps.select("location").distinct().agg(F.count(F.lit(1)).alias("distinct_locations"))


def overall_avg_speed(gps: DataFrame) -> DataFrame:
    """Mean of all non-NULL speeds, to two places."""
    return gps.agg(round2(F.avg("speed_kmh")).alias("avg_speed"))


def gps_summary(gps: DataFrame) -> DataFrame:
    """One row: pings, distinct zone values (NULL counts) and mean speed to
    two places.  Zones are aggregated first, then once more globally, so
    the table is scanned once."""
    by_zone = gps.groupBy("location").agg(
        F.count(F.lit(1)).alias("n"), F.sum("speed_kmh").alias("s"), F.count("speed_kmh").alias("c")
    )
    return by_zone.agg(
        F.sum("n").cast("bigint").alias("total_records"),
        F.count(F.lit(1)).alias("distinct_locations"),
        round2(F.sum("s") / F.sum("c")).alias("avg_speed"),
    )


def top_vehicles(gps: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (vehicle, zone) pairs with the highest mean speed (two
    places), with their ping counts, ranked 1..n."""
    pairs = gps.groupBy("vehicle_id", "location").agg(
        round2(F.avg("speed_kmh")).alias("avg_speed"), F.count(F.lit(1)).alias("num_records")
    )
    order = [F.col("avg_speed").desc_nulls_last(), F.col("vehicle_id").asc_nulls_first(),
             F.col("location").asc_nulls_first()]
    top = pairs.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "vehicle_id", "location", "avg_speed", "num_records")


def dedup_pings(gps: DataFrame) -> DataFrame:
    """Each ping once: the values of its first landing and the earliest
    received_at among its copies.  Few pings have copies, so rows are dealt
    by ping_id before they are combined: one shuffle and one sort."""
    first = gps.repartition("ping_id").groupBy("ping_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in PING_VALUES]), F.col("received_at")).alias("_v"),
        F.min("received_at").alias("received_at"),
    )
    return first.select("ping_id", *[F.col(f"_v.{c}").alias(c) for c in PING_VALUES], "received_at")


def hourly_speed_by_location(pings: DataFrame) -> DataFrame:
    """Per exact zone and clock hour [h, h+1h): pings and mean and maximum
    speed.  ``pings`` should be de-duplicated."""
    return (
        pings.groupBy("location", F.window("timestamp", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.avg("speed_kmh").alias("avg_speed"),
            F.max("speed_kmh").alias("max_speed"),
        )
        .select("location", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "pings", "avg_speed", "max_speed")
    )


# Rows of the densest vehicle that one window bucket should hold.
SESSION_BUCKET_ROWS = 2_000_000


def vehicle_sessions(pings: DataFrame, gap_minutes: float = 10.0, bucket_seconds: int | None = None,
                     bucket_rows: int = SESSION_BUCKET_ROWS) -> DataFrame:
    """Split each vehicle's pings into sessions separated by gaps longer
    than ``gap_minutes`` (exactly the gap continues a session).

    ``pings`` should be de-duplicated.  Pings are shuffled once, by vehicle and
    time bucket, and put together to pieces of sessions there; pieces that a
    bucket's edge has cut are joined afterwards.  Pieces are few, as gaps or
    edges lie between them, so the shared default vehicle id, however many
    pings it carries, is spread over many tasks.  Buckets are
    ``bucket_seconds`` wide, or, by default, sized from the data so the
    densest vehicle puts about ``bucket_rows`` pings in one.
    """
    rows = pings.where(F.col("vehicle_id").isNotNull()).select("vehicle_id", "timestamp", "speed_kmh")
    gap_us = int(round(gap_minutes * 60 * 1_000_000))
    width = bucket_seconds or adaptive_width_seconds(rows, ["vehicle_id"], "timestamp", bucket_rows)

    def with_session(parts: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
        """Add ``session_start``: the start of the latest part so far that follows a gap."""
        order = Window.partitionBy(*keys).orderBy(start)
        gap = F.timestamp_diff("MICROSECOND", F.lag(end).over(order), F.col(start))
        opened = F.when(F.col("gap").isNull() | (F.col("gap") > gap_us), F.col(start))
        return parts.withColumn("gap", gap).withColumn("session_start", F.last(opened, ignorenulls=True).over(order))

    pieces = (
        with_session(rows.withColumn("bucket", time_bucket("timestamp", width)), ["vehicle_id", "bucket"], "timestamp", "timestamp")
        .groupBy("vehicle_id", "bucket", F.col("session_start").alias("start"))
        .agg(F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("pings"), F.sum("speed_kmh").alias("total"),
             F.count("speed_kmh").alias("speeds"), F.max("speed_kmh").alias("max_speed"))
    )
    return with_session(pieces, ["vehicle_id"], "start", "end").groupBy("vehicle_id", "session_start").agg(
        F.max("end").alias("session_end"), F.sum("pings").alias("pings"),
        F.try_divide(F.sum("total"), F.sum("speeds")).alias("avg_speed"), F.max("max_speed").alias("max_speed"))


def speeding_vehicles(pings: DataFrame, limit: float = config.SPEED_LIMIT_KMH) -> DataFrame:
    """Per exact vehicle id (NULL a group): pings, alert pings, their share
    in percent (two places) and the top speed.  ``pings`` should be
    de-duplicated."""
    agg = pings.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(F.col("speed_kmh") > F.lit(limit)).alias("alert_pings"),
        F.max("speed_kmh").alias("max_speed"),
    )
    return agg.select("vehicle_id", "pings", "alert_pings",
                      round2(pct(F.col("alert_pings"), F.col("pings"))).alias("alert_pct"), "max_speed")


def approx_vehicles_by_location(gps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per exact zone: pings, and a HyperLogLog++ estimate of distinct
    non-NULL vehicle ids (relative standard deviation ``rsd``); the sketch
    is fixed-size, so a hot zone costs no more memory than a cold one."""
    return gps.groupBy("location").agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles_estimate"),
    )


def speed_quantiles_by_location(gps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per exact zone: n speeds and approximate p50, p90, p99 (values from
    the data, rank error at most n / accuracy), from mergeable sketches."""
    agg = gps.groupBy("location").agg(
        F.count("speed_kmh").alias("n"),
        F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.select("location", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def alerts_by_zone_hour(pings: DataFrame, limit: float = config.SPEED_LIMIT_KMH) -> DataFrame:
    """Per exact zone and clock hour: pings, pings over the speed limit and
    their share in percent (two places), to see where and when speeding
    clusters.  ``pings`` should be de-duplicated."""
    agg = pings.groupBy("location", F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if(F.col("speed_kmh") > F.lit(limit)).alias("alert_pings"),
    )
    return agg.select(
        "location", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pings",
        "alert_pings", round2(pct(F.col("alert_pings"), F.col("pings"))).alias("alert_pct"),
    )
