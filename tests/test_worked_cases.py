"""Reports over a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from transitlens import schemas
from transitlens.operators import gps, kpis


def at(minute, hour=10, day=1):
    return dt.datetime(2026, 3, day, hour, minute)


@pytest.fixture(scope="module")
def pings(spark):
    rows = [(1, at(0), 51.0, 0.0, 80.0, "A", "x"), (2, at(5), 51.0, 0.0, 70.0, "A", "x"), (3, at(20), 51.01, 0.0, None, "A", "x"),
            (4, at(25), 51.02, 0.0, 30.0, "A", "y"), (5, at(0, 11), 51.0, 0.0, 90.0, "B", "x")]
    return spark.createDataFrame([(*r, r[1]) for r in rows], schemas.GPS_PINGS)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_speeds_by_zone_hour_and_vehicle(pings):
    assert rows(gps.hourly_speed_by_location(pings), "location", "window_start") == [
        ("x", at(0), at(0, 11), 3, 75.0, 80.0), ("x", at(0, 11), at(0, 12), 1, 90.0, 90.0), ("y", at(0), at(0, 11), 1, 30.0, 30.0)]
    assert rows(gps.speeding_vehicles(pings), "vehicle_id") == [("A", 4, 1, 25.0, 80.0), ("B", 1, 1, 100.0, 90.0)]
    assert rows(gps.speed_summary_sql(pings), "location") == [("x", 4, 80.0, 90.0), ("y", 1, 30.0, 30.0)]


def test_usual_figures_cover_exactly_the_week_before(spark):
    polls = [(1, at(0, day=1), 1.0), (2, at(1, day=1), 2.0), (3, at(0, day=5), 6.0), (4, at(1, day=8), 9.0), (5, at(1, day=8), 5.0)]
    card = spark.createDataFrame([(p, t, 1, v, 0, 0, 0.0, 0, 0, 0.0) for p, t, v in polls], schemas.SCORECARD)
    usual = rows(kpis.scorecard_vs_usual(card).select("poll", "severity_index", "usual_severity_index", "delay_rate_pct"), "poll")
    assert usual == [(1, 1.0, None, None), (2, 2.0, 1.0, None), (3, 6.0, 1.5, None), (4, 9.0, 4.0, None), (5, 5.0, 4.0, None)]
    days = rows(kpis.scorecard_by_day(card), "day")
    assert [(d[1], d[2]) for d in days] == [(2, 1.5), (1, 6.0), (2, 7.0)]
