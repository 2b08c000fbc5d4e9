"""Jobs that keep stored tables: pings by day, merged days, road history, forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from transitlens.operators import bikes
from transitlens.plans import catalog, dashboard, ops_refresh, ping_tables, upkeep
from transitlens.sources import tables


def _pings(spark, rows):
    """Made-up pings: (ping_id, day, speed, vehicle, landing minute)."""
    return spark.createDataFrame(
        [(i, dt.datetime(2026, 3, day, 10), 51.5, 0.1, speed, vehicle, " Central ", dt.datetime(2026, 3, day, 11, minute))
         for i, day, speed, vehicle, minute in rows], tables.schemas.GPS_PINGS)


def test_pings_loaded_in_any_order_are_kept_once(spark, tmp_path):
    path = str(tmp_path / "pings")
    late = [(1, 1, 40.0, None, 1), (4, 1, -1.0, "VEH_1", 5)]
    for rows in ([(1, 1, 30.0, "VEH_1", 2), (2, 2, 300.0, "VEH_2", 1)], late, late):
        ping_tables.load_pings(spark, _pings(spark, rows), path)
    kept = ping_tables.read_pings(spark, path).orderBy("ping_id").collect()
    assert [(r.ping_id, r.speed_kmh, r.location) for r in kept] == [(2, None, "central"), (4, None, "central")]
    (aside,) = ping_tables.read_pings(spark, path, ping_tables.SET_ASIDE).collect()
    assert (aside.ping_id, aside.speed_kmh, aside.location, aside.reason) == (1, 40.0, " Central ", "no vehicle id")


def _rows(spark, root):
    t = ops_refresh.read_curated(spark, root)
    return [sorted(map(str, df.collect())) for df in (t.road, t.line, t.bike)]


def test_merged_days_hold_the_same_rows_and_polls_can_still_be_replaced(spark, tmp_path):
    d = tables_dir("sf0.001")
    responses, polls = tables.read_responses(spark, d), tables.read_polls(spark, d)
    first, second, third = (str(tmp_path / name) for name in ("a", "b", "c"))
    ops_refresh.write_curated(ops_refresh.flatten(responses), polls, first)
    before = _rows(spark, first)
    for r in upkeep.merge_days(spark, first, second).collect():
        assert 1 <= r.files_after <= r.files_before and r.polls <= r.row_count
    assert _rows(spark, second) == before

    poll = responses.where("feed = 'road' AND status_code = 200").select(F.min("poll")).head()[0]
    one = polls.where(F.col("poll") == poll)
    ops_refresh.write_curated(ops_refresh.flatten(responses.where("poll IS NULL")), one, second)
    left = [[r for r in rows if f"Row(poll={poll}," not in r] for rows in before]
    assert _rows(spark, second) == left
    upkeep.merge_days(spark, second, third).collect()
    assert _rows(spark, third) == left


def test_late_polls_take_their_place_in_the_road_history(spark, tmp_path):
    d = tables_dir("sf0.001")
    responses = tables.read_responses(spark, d)
    path = str(tmp_path / "history")
    for odd in (0, 1):
        versions = upkeep.refresh_disruption_versions(spark, responses.where(F.col("poll") % 2 == odd), path)
    assert sorted(map(str, versions.collect())) == sorted(map(str, catalog.disruption_versions(spark, d).collect()))


def test_forecasts_are_no_worse_than_each_stations_mean(spark):
    reports = bikes.supply_reports(catalog.cast_bike_counts(spark, tables_dir("sf0.01")))
    cutoff = bikes.supply_cutoff(reports).head().cutoff
    past, later = reports.where(F.col("timestamp") <= cutoff), reports.where(F.col("timestamp") > cutoff)
    got = catalog.bike_supply_forecast(spark, tables_dir("sf0.01"))
    assert got.count() == later.count()
    assert got.where("forecast_bikes IS NULL OR forecast_bikes < 0").isEmpty()
    means = past.groupBy("bikepoint_id").agg(F.avg("bikes_available").alias("mean"))
    overall = past.agg(F.avg("bikes_available")).head()[0]
    plain = got.join(means, "bikepoint_id", "left").fillna({"mean": overall})
    error, guess = plain.agg(F.avg(F.abs(F.col("forecast_bikes") - F.col("actual_bikes"))),
                             F.avg(F.abs(F.col("mean") - F.col("actual_bikes")))).head()
    assert error <= guess


def test_an_empty_past_forecasts_nothing(spark):
    reports = bikes.supply_reports(catalog.cast_bike_counts(spark, tables_dir("sf0.001")))
    assert bikes.forecast_supply(reports, bikes.learn_supply(reports.limit(0))).isEmpty()


def test_late_responses_and_pings_correct_the_dashboard(spark, tmp_path):
    d = tables_dir("sf0.001")
    responses, polls, pings = tables.read_responses(spark, d), tables.read_polls(spark, d), tables.read_gps(spark, d)
    root, late = str(tmp_path / "dashboard"), F.pmod(F.xxhash64("received_at"), F.lit(3))
    for part in (1, 0, 2):
        landed = responses.where(late == part)
        dashboard.refresh_dashboard(spark, landed, polls.join(landed, "poll", "left_semi") if part else polls, pings.where(late == part), root)
    got = dashboard.read_dashboard(spark, root)
    assert sorted(map(str, got.collect())) == sorted(map(str, catalog.network_dashboard(spark, d).collect()))
