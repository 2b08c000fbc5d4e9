"""Long chains, hotspots, reissued works, supply changes and fleet reach, over
rows made up for the tests and over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from transitlens import schemas
from transitlens.functions import graphs
from transitlens.operators import bikes, city_map, kpis, works
from transitlens.plans import catalog, fleet_reach

DAY = dt.datetime(2026, 3, 1)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_long_chains_are_one_group(spark):
    chain = [(i, i + 1) for i in range(0, 400)] + [(500, 500), (701, 700), (701, 702), (702, 700)]
    groups = dict(rows(graphs.connected(spark.createDataFrame(chain, "a long, b long")), "node"))
    assert groups == {**{i: 0 for i in range(401)}, 500: 500, 700: 700, 701: 700, 702: 700}
    steps = spark.createDataFrame([(i + 1, i) for i in range(50)] + [(99, 20)], "node long, previous long")
    assert {first for _, first in rows(graphs.first_of_chain(steps), "node")} == {0}


def test_groups_come_from_stored_tables_so_that_plans_stay_small(spark):
    groups = graphs.connected(spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long"))
    assert groups.count() == 41 and groups.select("group").distinct().count() == 1
    assert groups.inputFiles()


def ping(i, lat, lon, speed, vehicle, minute=0):
    when = DAY + dt.timedelta(minutes=minute)
    return i, when, lat, lon, speed, vehicle, "z", when


def test_hotspots_join_at_corners_and_leave_out_single_vehicles(spark):
    pings = spark.createDataFrame([
        ping(1, 51.523, -0.1, 0.0, "A"), ping(2, 51.523, -0.1, 0.0, "B"), ping(3, 51.5235, -0.1, 0.0, "B"),
        ping(4, 51.524, -0.0991, 0.0, "A"), ping(5, 51.5249, -0.0995, 0.0, "C"),
        ping(6, 51.53, -0.1, 0.0, "A"), ping(7, 51.53, -0.1, 0.0, "A"), ping(8, 51.523, -0.1, 5.0, "D")], schemas.GPS_PINGS)
    (row,) = rows(city_map.stop_hotspots(pings), "cell_lat")
    assert row[:5] == (51523, -100, 2, 5, 3)
    assert row[5:] == pytest.approx(((51.523 * 2 + 51.5235 + 51.524 + 51.5249) / 5, (-0.3 - 0.0991 - 0.0995) / 5))


def test_tiles_of_each_level_hold_all_pings(spark):
    tiles = catalog.speed_map_tiles(spark, tables_dir("sf0.001"))
    assert tiles.groupBy("zoom").agg(F.sum("pings").alias("n")).select("n").distinct().count() == 1
    coarse = tiles.groupBy((F.col("zoom") - 1).alias("zoom"), F.expr("x div 2").alias("x"), F.expr("y div 2").alias("y")).agg(F.sum("pings").alias("n"))
    assert tiles.join(coarse, ["zoom", "x", "y"], "left").where("zoom < 16 AND NOT (pings <=> n)").isEmpty()


def road_rows(spark, listed):
    """Road rows from (id, day, comments)."""
    return spark.createDataFrame(
        [(int(day * 10), 0, i, None, None, None, text, None, DAY + dt.timedelta(days=day), "", "") for i, day, text in listed], schemas.ROAD_ROWS)


def places(spark, at):
    return spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in at.items()], "disruption_id string, lat double, lon double")


def test_reissued_works_lead_back_to_the_first(spark):
    road = road_rows(spark, [
        ("A", 1, "Lane one closed"), ("A", 3, "Lane one closed"), ("B", 4, "Lane two closed"), ("C", 11, "Lane two closed."), ("D", 12, "Lane two closed"),
        ("E", 4, "Something else"), ("F", 4, "Lane one closed"), ("G", 4, None), ("H", 3, "Lane one closed")])
    at = places(spark, {**{i: (51.5, 0.0) for i in "ABCDEGH"}, "F": (51.51, 0.0)})
    assert rows(works.reissued_disruptions(road, at, text_change=0.21), "disruption_id") == [
        (i, previous, "A", DAY + dt.timedelta(days=1)) for i, previous in ("BA", "CB", "DC")]
    # With less time between them, the chain breaks before C.
    assert rows(works.reissued_disruptions(road, at, 6, text_change=0.21).select("disruption_id", "original_id"), "disruption_id") == [("B", "A"), ("D", "C")]


def test_works_coincide_in_polls_that_list_both(spark):
    road = road_rows(spark, [(i, day, "") for i, days in {"A": (1, 2, 3), "B": (2, 2, 3, 4), "C": (5,), "D": (1, 2)}.items() for day in days])
    at = places(spark, {"A": (51.5, 0.0), "B": (51.504, 0.0), "C": (51.5, 0.0), "D": (51.6, 0.0)})
    (row,) = rows(works.works_that_coincide(road, at), "disruption_a")
    assert row[:2] + row[3:] == ("A", "B", 2, DAY + dt.timedelta(days=2), DAY + dt.timedelta(days=3)) and row[2] == pytest.approx(444.8, abs=0.1)


@pytest.mark.parametrize("bucket_seconds", [7 * 86400, 3 * 86400, 3600])
def test_supply_shifts_at_the_clearest_division(spark, bucket_seconds):
    supply = {"step": [4, 4, 4, 9, 9], "flat": [5, 5, 5, 5], "short": [1, 9, 9], "even": [1, 3, 3, 1], "tie": [0, 0, 6, 6, 0, 0], "gap": [None, 2, 2, 8, None, 8]}
    reports = spark.createDataFrame(
        [(s, p, 0, DAY + dt.timedelta(days=p), n) for s, values in supply.items() for p, n in enumerate(values)] + [("step", 0, -1, DAY, 100)],
        "bikepoint_id string, poll long, pos long, timestamp timestamp_ntz, bikes_available int")
    got = {r[0]: r[1:] for r in rows(bikes.supply_shifts(reports, bucket_seconds), "bikepoint_id")}
    assert got["step"] == (3, DAY + dt.timedelta(days=3), 4.0, 9.0, 1.0) and got["gap"] == (3, DAY + dt.timedelta(days=3), 2.0, 8.0, 1.0)
    assert got["tie"][:4] == (2, DAY + dt.timedelta(days=2), 0.0, 3.0) and set(got) == {"step", "gap", "tie"}


def test_alerts_take_the_newest_usable_poll(spark):
    polls = spark.createDataFrame([(1, DAY), (2, DAY), (3, DAY + dt.timedelta(hours=9))], schemas.FEED_POLLS)
    road = road_rows(spark, [("A", 0, "")]).withColumn("poll", F.lit(2).cast("bigint"))
    alerts = spark.createDataFrame([ping(1, 0.0, 0.0, 80.0, "A", -1), ping(2, 0.0, 0.0, 80.0, "A"), ping(3, 0.0, 0.0, 80.0, "A", 539),
                                    ping(4, 0.0, 0.0, 80.0, None, 540), ping(4, 0.0, 0.0, 80.0, None, 540)], schemas.GPS_PINGS)
    got = kpis.road_state_at_alert(alerts, polls, road).select("ping_id", "poll", "road_disruption_count")
    assert rows(got, "ping_id") == [(1, None, None), (2, 2, 1), (3, 2, 1), (4, 3, 0), (4, 3, 0)]


def test_fleet_reach_is_near_the_exact_numbers(spark, tmp_path):
    folder = tables_dir("sf0.1")
    pings = catalog._known_pings(spark, folder)
    late = F.col("ping_id") % 5 == 0
    for part in (~late, late, late):
        fleet_reach.add_to_reach(spark, pings.where(part), str(tmp_path / "reach"))
    got = fleet_reach.vehicles_in_windows(spark.read.parquet(str(tmp_path / "reach")))
    seen = pings.select("location", "vehicle_id", F.to_date("timestamp").alias("of")).distinct()
    exact = got.alias("g").join(seen.alias("s"), F.expr("g.location <=> s.location AND s.of BETWEEN g.day - 29 AND g.day"), "left").groupBy(
        "g.location", "g.day", "vehicles_7d", "vehicles_30d").agg(
        F.countDistinct(F.when(F.col("of") > F.date_sub("day", 7), F.col("vehicle_id"))).alias("week"), F.countDistinct("vehicle_id").alias("month"))
    checked = exact.collect()
    days = pings.agg(F.datediff(F.max("timestamp"), F.min("timestamp")) + 1).first()[0]
    assert len(checked) == days * pings.select("location").distinct().count()
    for r in checked:
        for estimate, n in ((r.vehicles_7d, r.week), (r.vehicles_30d, r.month)):
            assert abs(estimate - n) <= max(1, 0.05 * n) and (estimate == 0) == (n == 0)
