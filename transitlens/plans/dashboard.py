"""The network dashboard: one row per clock hour, kept as a table by day.

Beside the dashboard, the folder keeps what it is made from, each by day: the
response chosen for each poll and feed with its figures, and the cleaned
pings with their hourly sums.  New responses and pings only read and replace
their own days there; bodies are parsed once, when they land.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens import config
from transitlens.operators import feeds, kpis
from transitlens.operators.responses import first_successful_response, usable_responses
from transitlens.plans.ping_tables import load_pings, read_pings
from transitlens.plans.workspace import ensure_checkpoint_root

#: Feed -> its columns of the dashboard: time of the poll, count and rate, with their scorecard columns.
FEED_COLUMNS = {
    config.ROAD_FEED: ("road_as_of", "road_disruption_count", "road_disruption_severity_index"),
    config.LINE_FEED: ("line_as_of", "tube_lines_delayed", "tube_delay_rate_pct"),
    config.BIKE_FEED: ("bike_as_of", "bike_stations_low_supply", "bike_stress_rate_pct"),
}
TRAFFIC = ("pings", "vehicles", "avg_speed", "speed_alerts")


def clock_hour(time: str) -> Column:
    """Start of the hour that ``time`` is in."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(time))


def _replace_days(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", F.col("day")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def poll_states(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """Per poll and feed, the ``attempt`` and ``response_id`` that the poller settled on, whether it is
    ``usable``, and the feed's two figures.  A row without a feed says that the poll took place."""
    card = kpis.ops_scorecard(polls, feeds.road_disruptions_from_json(responses), feeds.line_status_from_json(responses),
                              feeds.bike_rows(responses))
    figures = card.select("poll", F.explode(F.array(*(
        F.struct(F.lit(feed).alias("feed"), F.col(count).alias("n"), F.col(rate).alias("rate"))
        for feed, (_, count, rate) in FEED_COLUMNS.items()))).alias("f")).select("poll", "f.*")
    usable = usable_responses(responses).select("poll", "feed", F.lit(True).alias("usable"))
    chosen = first_successful_response(responses).select("poll", "feed", "attempt", "response_id").join(
        usable, ["poll", "feed"], "left").join(figures, ["poll", "feed"])
    times = polls.select("poll", "poll_time", F.to_date("poll_time").alias("day"))
    return times.unionByName(chosen.join(times, "poll"), allowMissingColumns=True)


def _keep_states(spark: SparkSession, states: DataFrame, path: str) -> None:
    """Add states to those stored.  Of a poll's attempts that landed apart, the first one counts."""
    stored = _stored(spark, path)
    if stored is not None:
        days = states.select("day").distinct()
        states = states.unionByName(stored.join(days, "day", "left_semi"))
    rest = F.struct("poll_time", "attempt", "response_id", "usable", "n", "rate")
    states = states.groupBy("day", "poll", "feed").agg(F.min_by(rest, F.struct("attempt", "response_id")).alias("s"))
    _replace_days(states.select("day", "poll", "feed", "s.*").checkpoint(), path)


def hourly_traffic(pings: DataFrame) -> DataFrame:
    """Per day and hour, the number of pings and vehicles, their mean speed and the speed alerts."""
    return pings.groupBy("day", clock_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("vehicle_id").alias("vehicles"), F.avg("speed_kmh").alias("avg_speed"),
        F.count_if(F.col("speed_kmh") > config.SPEED_LIMIT_KMH).alias("speed_alerts"))


def dashboard_hours(states: DataFrame, traffic: DataFrame) -> DataFrame:
    """Every hour from the first to the last with a poll or ping, with each feed's last known state.

    Only a row per hour takes part in the window over all hours: a year has 8,784 at most, however
    much data it holds.
    """
    def last(feed: str) -> Column:
        known = F.when((F.col("feed") == feed) & F.col("usable"), F.struct("poll_time", "poll", "n", "rate"))
        return F.max(known).alias(feed)

    polled = states.groupBy(clock_hour("poll_time").alias("hour")).agg(*(last(feed) for feed in FEED_COLUMNS))
    seen = polled.unionByName(traffic.where("hour IS NOT NULL").select("hour", *TRAFFIC), allowMissingColumns=True)
    every = seen.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    hours = seen.unionByName(every, allowMissingColumns=True).groupBy("hour").agg(
        *(F.max(c).alias(c) for c in (*FEED_COLUMNS, *TRAFFIC)))
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    hours = hours.withColumns({feed: F.max(feed).over(so_far) for feed in FEED_COLUMNS})
    return hours.select("hour", *(
        F.col(f"{feed}.{field}").alias(name) for feed, names in FEED_COLUMNS.items() for field, name in zip(("poll_time", "n", "rate"), names)),
        *(F.col(c) if c == "avg_speed" else F.coalesce(c, F.lit(0)).alias(c) for c in TRAFFIC))


def refresh_dashboard(spark: SparkSession, responses: DataFrame, polls: DataFrame, pings: DataFrame, root: str) -> None:
    """Bring the dashboard at ``root`` up to date with newly landed responses and pings.

    ``polls`` has at least the polls of the responses.  What lands late corrects the hours already
    written: all from its day on are replaced, as a feed's state may be carried on to them.
    """
    ensure_checkpoint_root(spark)
    states_path, pings_path, traffic_path, hours_path = (f"{root}/{name}" for name in ("poll_states", "pings", "traffic", "hours"))
    states = poll_states(responses, polls).checkpoint()
    _keep_states(spark, states, states_path)
    load_pings(spark, pings, pings_path)
    days = pings.select(F.to_date("timestamp").alias("day")).distinct().checkpoint()
    # A row without an hour stands for a day that has lost its last ping.
    traffic = hourly_traffic(read_pings(spark, pings_path).join(days, "day", "left_semi"))
    _replace_days(traffic.unionByName(days, allowMissingColumns=True), traffic_path)

    hours = dashboard_hours(spark.read.parquet(states_path), spark.read.parquet(traffic_path)).withColumn("day", F.to_date("hour"))
    changed = states.select("day").union(days)
    written = _stored(spark, hours_path)
    if written is not None:
        # Hours without data between the last one written and the new ones are missing too.
        changed = changed.union(written.agg(F.max("day")))
    first = changed.agg(F.min("day")).head()[0]
    if first is not None:
        _replace_days(hours.where(F.col("day") >= F.lit(first)), hours_path)


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The hours of the dashboard that :func:`refresh_dashboard` keeps at ``root``."""
    return spark.read.parquet(f"{root}/hours").drop("day")
