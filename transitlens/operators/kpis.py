"""Operational KPIs over the curated feed rows, per poll.

Reports that need one row per poll, including polls where a feed had no
usable response, start from ``polls`` and merge each feed's contribution by
a single ``groupBy("poll")`` over a union of narrow projections: Spark
combines the rows map-side, shuffles one small row per poll and task, and
no join is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import config
from transitlens.functions.sequences import time_bucket, with_latest
from transitlens.functions.values import pct, round2


def severity_weight_expr(
    severity: str = "severity",
    weights: Mapping[str, float] = config.SEVERITY_WEIGHTS,
    default: float = config.DEFAULT_SEVERITY_WEIGHT,
):
    expr = None
    for label, weight in weights.items():
        cond = F.col(severity) == F.lit(label)
        expr = F.when(cond, F.lit(float(weight))) if expr is None else expr.when(cond, F.lit(float(weight)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def severity_weight(
    road: DataFrame,
    weights: Mapping[str, float] = config.SEVERITY_WEIGHTS,
    default: float = config.DEFAULT_SEVERITY_WEIGHT,
) -> DataFrame:
    """Road rows with ``sev_weight``, the numeric weight of their severity
    label; any other label, NULL included, gets ``default``."""
    return road.select("poll", "pos", "disruption_id", "severity",
                       severity_weight_expr("severity", weights, default).alias("sev_weight"))


def is_delayed(status: str = "status", good: Sequence[str] = config.GOOD_LINE_STATUSES):
    """Non-NULL status outside the good list (exact, case-sensitive)."""
    return F.col(status).isNotNull() & ~F.col(status).isin(*good)


def delayed_lines(line: DataFrame, good: Sequence[str] = config.GOOD_LINE_STATUSES) -> DataFrame:
    """Line status rows that count as delayed."""
    return line.where(is_delayed("status", good))


def is_low_supply(bikes: str = "bikes_available", limit: int = config.LOW_SUPPLY_BIKES):
    return F.coalesce(F.col(bikes) <= F.lit(limit), F.lit(False))


def low_supply_stations(bike: DataFrame, limit: int = config.LOW_SUPPLY_BIKES) -> DataFrame:
    """Bike station rows with ``limit`` bikes or fewer; NULL is not low."""
    return bike.where(F.col("bikes_available") <= F.lit(limit))


def _per_poll(polls: DataFrame, parts: list[DataFrame], sums: Sequence[str]) -> DataFrame:
    """Union the polls (all sums 0) with per-row contributions and add them
    up per poll in one aggregate."""
    base = polls.select("poll", "poll_time", *[F.lit(0).cast("bigint").alias(s) for s in sums])
    rows = base
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("poll").agg(
        F.max("poll_time").alias("poll_time"),
        *[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in sums],
    )


def _road_part(road: DataFrame, weights, default) -> DataFrame:
    return road.select(
        "poll",
        F.lit(1).cast("bigint").alias("road_rows"),
        severity_weight_expr("severity", weights, default).alias("weight"),
    )


def _line_part(line: DataFrame, good) -> DataFrame:
    return line.select(
        "poll",
        F.lit(1).cast("bigint").alias("line_rows"),
        is_delayed("status", good).cast("bigint").alias("delayed_rows"),
    )


def _bike_part(bike: DataFrame, limit) -> DataFrame:
    return bike.select(
        "poll",
        F.lit(1).cast("bigint").alias("bike_rows"),
        is_low_supply("bikes_available", limit).cast("bigint").alias("low_rows"),
    )


def severity_index(
    polls: DataFrame,
    road: DataFrame,
    weights: Mapping[str, float] = config.SEVERITY_WEIGHTS,
    default: float = config.DEFAULT_SEVERITY_WEIGHT,
) -> DataFrame:
    """Per poll: number of road disruptions and their mean severity weight
    (unrounded; 0.0 for a poll without road rows)."""
    base = polls.select("poll", F.lit(0).cast("bigint").alias("road_rows"), F.lit(None).cast("double").alias("weight"))
    agg = base.unionByName(_road_part(road, weights, default)).groupBy("poll").agg(
        F.sum("road_rows").alias("road_disruption_count"),
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("severity_index"),
    )
    return agg


def tube_delay_rate(
    polls: DataFrame, line: DataFrame, good: Sequence[str] = config.GOOD_LINE_STATUSES
) -> DataFrame:
    """Per poll: line status rows, delayed rows and 100 * delayed / total
    (unrounded; 0.0 when the poll has no line rows)."""
    agg = _per_poll(polls, [_line_part(line, good)], ["line_rows", "delayed_rows"])
    return agg.select(
        "poll",
        F.col("line_rows").alias("tube_lines_total"),
        F.col("delayed_rows").alias("tube_lines_delayed"),
        pct(F.col("delayed_rows"), F.col("line_rows")).alias("tube_delay_rate_pct"),
    )


def bike_stress_rate(polls: DataFrame, bike: DataFrame, limit: int = config.LOW_SUPPLY_BIKES) -> DataFrame:
    """Per poll: station rows, low-supply rows and 100 * low / total
    (unrounded; 0.0 when the poll has no bike rows)."""
    agg = _per_poll(polls, [_bike_part(bike, limit)], ["bike_rows", "low_rows"])
    return agg.select(
        "poll",
        F.col("bike_rows").alias("bike_stations_total"),
        F.col("low_rows").alias("bike_stations_low_supply"),
        pct(F.col("low_rows"), F.col("bike_rows")).alias("bike_stress_rate_pct"),
    )


def ops_scorecard(
    polls: DataFrame,
    road: DataFrame,
    line: DataFrame,
    bike: DataFrame,
    weights: Mapping[str, float] = config.SEVERITY_WEIGHTS,
    default_weight: float = config.DEFAULT_SEVERITY_WEIGHT,
    good: Sequence[str] = config.GOOD_LINE_STATUSES,
    low_limit: int = config.LOW_SUPPLY_BIKES,
) -> DataFrame:
    """The operations scorecard: one row per poll with the road severity
    index, tube delay rate and bike stress rate side by side.  Index and
    rates are rounded to two places (halves away from zero); a feed without
    usable data contributes zeros.  One aggregate, one shuffle."""
    base = polls.select(
        "poll", "poll_time",
        *[F.lit(0).cast("bigint").alias(c) for c in ("road_rows", "line_rows", "delayed_rows", "bike_rows", "low_rows")],
        F.lit(None).cast("double").alias("weight"),
    )
    rows = (
        base.unionByName(_road_part(road, weights, default_weight), allowMissingColumns=True)
        .unionByName(_line_part(line, good), allowMissingColumns=True)
        .unionByName(_bike_part(bike, low_limit), allowMissingColumns=True)
    )
    agg = rows.groupBy("poll").agg(
        F.max("poll_time").alias("timestamp"),
        F.coalesce(F.sum("road_rows"), F.lit(0)).cast("bigint").alias("road_disruption_count"),
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("_index"),
        F.coalesce(F.sum("line_rows"), F.lit(0)).cast("bigint").alias("tube_lines_total"),
        F.coalesce(F.sum("delayed_rows"), F.lit(0)).cast("bigint").alias("tube_lines_delayed"),
        F.coalesce(F.sum("bike_rows"), F.lit(0)).cast("bigint").alias("bike_stations_total"),
        F.coalesce(F.sum("low_rows"), F.lit(0)).cast("bigint").alias("bike_stations_low_supply"),
    )
    return agg.select(
        "poll",
        "timestamp",
        "road_disruption_count",
        round2(F.col("_index")).alias("road_disruption_severity_index"),
        "tube_lines_total",
        "tube_lines_delayed",
        round2(pct(F.col("tube_lines_delayed"), F.col("tube_lines_total"))).alias("tube_delay_rate_pct"),
        "bike_stations_total",
        "bike_stations_low_supply",
        round2(pct(F.col("bike_stations_low_supply"), F.col("bike_stations_total"))).alias("bike_stress_rate_pct"),
    )


def executive_summary(scorecard: DataFrame) -> DataFrame:
    """Per poll, the three headline counts of the scorecard."""
    return scorecard.select(
        "poll",
        F.col("road_disruption_count").alias("disruptions"),
        F.col("tube_lines_delayed").alias("delayed_lines"),
        F.col("bike_stations_total").alias("bike_stations"),
    )


def scorecard_by_day(scorecard: DataFrame) -> DataFrame:
    """Daily roll-up of the per-poll scorecard for trend reporting."""
    return scorecard.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("road_disruption_severity_index").alias("avg_severity_index"),
        F.avg("tube_delay_rate_pct").alias("avg_delay_rate_pct"),
        F.avg("bike_stress_rate_pct").alias("avg_stress_rate_pct"),
        F.max("tube_delay_rate_pct").alias("max_delay_rate_pct"),
        F.sum("road_disruption_count").cast("bigint").alias("disruptions"),
    )


# Figure -> its scorecard column, and the total without which it is unknown.
SCORECARD_FIGURES = {
    "severity_index": ("road_disruption_severity_index", "road_disruption_count"),
    "delay_rate_pct": ("tube_delay_rate_pct", "tube_lines_total"),
    "stress_rate_pct": ("bike_stress_rate_pct", "bike_stations_total"),
}


def scorecard_vs_usual(scorecard: DataFrame, days: int = 7) -> DataFrame:
    """Each poll's figures beside their means over the ``days`` before it.
    A figure without data behind it is NULL, and no part of a mean.

    The span before a poll is the earlier part of its own day, the whole
    days before, and the later part of the day ``days`` ago.  Each poll is
    also placed, as ``old``, on the day where it leaves the span, so all sums
    over polls stay within one day; whole days are added up beforehand.
    """
    known = scorecard.select("poll", "timestamp", *[
        F.when(F.col(total) > 0, F.col(value)).alias(name) for name, (value, total) in SCORECARD_FIGURES.items()])
    span = F.make_dt_interval(F.lit(days))
    placed = known.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("old")).withColumn(
        "at", F.when(F.col("old"), F.col("timestamp") + span).otherwise(F.col("timestamp"))
    ).withColumns({"day": F.to_date("at"), "us": F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at"))})
    earlier = Window.partitionBy("day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("day").orderBy(F.col("us").desc()).rangeBetween(Window.unboundedPreceding, 0)
    between = Window.orderBy("number").rangeBetween(1 - days, -1)

    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    daily = known.groupBy(F.to_date("timestamp").alias("day")).agg(
        *[f(name).alias(f"{f.__name__}_{name}") for name in SCORECARD_FIGURES for f in (F.sum, F.count)]
    ).withColumn("number", number)
    whole = daily.select("day", *[F.sum(f"{f}_{name}").over(between).alias(f"{f}_{name}")
                                  for name in SCORECARD_FIGURES for f in ("sum", "count")])

    def part(f, name: str) -> Column:
        own = f(F.when(~F.col("old"), F.col(name))).over(earlier)
        leaving = f(F.when(F.col("old"), F.col(name))).over(later)
        return F.coalesce(own, F.lit(0)) + F.coalesce(leaving, F.lit(0))

    parts = placed.withColumns({f"part_{f.__name__}_{name}": part(f, name) for name in SCORECARD_FIGURES for f in (F.sum, F.count)})
    rows = parts.where(~F.col("old")).join(whole, "day")

    def usual(name: str) -> Column:
        total, n = (F.col(f"part_{f}_{name}") + F.coalesce(f"{f}_{name}", F.lit(0)) for f in ("sum", "count"))
        return F.when(n > 0, total / n).alias(f"usual_{name}")

    return rows.select("poll", "timestamp", *[c for name in SCORECARD_FIGURES for c in (F.col(name), usual(name))])


def row_counts(polls: DataFrame, road: DataFrame, line: DataFrame, bike: DataFrame) -> DataFrame:
    """Rows per poll and feed after flattening; 0 for a feed without a
    usable response.  Every poll gets all three feeds by exploding a
    literal list, not by a join."""
    base = polls.select("poll", F.explode(F.array(*[F.lit(f) for f in config.FEEDS])).alias("feed"),
                        F.lit(0).cast("bigint").alias("n"))
    parts = [
        road.select("poll", F.lit(config.ROAD_FEED).alias("feed"), F.lit(1).cast("bigint").alias("n")),
        line.select("poll", F.lit(config.LINE_FEED).alias("feed"), F.lit(1).cast("bigint").alias("n")),
        bike.select("poll", F.lit(config.BIKE_FEED).alias("feed"), F.lit(1).cast("bigint").alias("n")),
    ]
    rows = base
    for part in parts:
        rows = rows.unionByName(part)
    return rows.groupBy("poll", "feed").agg(F.sum("n").cast("bigint").alias("row_count"))


def incidents_by_severity(road: DataFrame) -> DataFrame:
    """Per poll and exact severity label (NULL its own group): incidents,
    most frequent first, then label ascending with NULL first."""
    return (
        road.groupBy("poll", "severity")
        .agg(F.count(F.lit(1)).alias("incidents"))
        .orderBy(F.col("poll"), F.col("incidents").desc(), F.col("severity").asc_nulls_first())
    )


def lines_by_status(line: DataFrame) -> DataFrame:
    """Per poll and exact status label: line_count, most frequent first."""
    return (
        line.groupBy("poll", "status")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .orderBy(F.col("poll"), F.col("line_count").desc(), F.col("status").asc_nulls_first())
    )


def lowest_bike_stations(bike: DataFrame, n: int = 15) -> DataFrame:
    """Per poll, the ``n`` stations with the fewest bikes (an unknown count
    ranks lowest), ties by bikepoint_id then pos.  Spark plans a per-group
    limit before the shuffle, so only n rows per poll and task move."""
    w = Window.partitionBy("poll").orderBy(
        F.col("bikes_available").asc_nulls_first(), F.col("bikepoint_id").asc_nulls_first(), F.col("pos")
    )
    ranked = bike.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "poll", F.col("rank").cast("int").alias("rank"), "bikepoint_id", "name", "bikes_available", "docks_total"
    )


def first_rows(road: DataFrame, n: int = 20) -> DataFrame:
    """Per poll, the first ``n`` road rows in response order."""
    return road.where(F.col("pos") < n)


def road_state_at_alert(alerts: DataFrame, polls: DataFrame, road: DataFrame) -> DataFrame:
    """Each speed alert with the newest of ``polls`` that is not after it: its
    time, number of road disruptions and severity index (NULL before the first).

    ``polls`` should be those with a usable road response, so that failed ones
    are passed over, however old the last one is.
    """
    states = polls.join(severity_index(polls, road), "poll").select(
        F.col("poll_time").alias("timestamp"), "poll", "road_disruption_count", round2(F.col("severity_index")).alias("road_disruption_severity_index"))
    alert = ["ping_id", "timestamp", "vehicle_id", "location", "speed_kmh"]
    found = with_latest(alerts.select(alert), states, "timestamp", ["poll"], lambda time: time_bucket(time, 3600))
    return found.select(*alert, "state.poll", F.col("state.timestamp").alias("poll_time"),
                        "state.road_disruption_count", "state.road_disruption_severity_index")
