"""Per-poll KPIs, the scorecard and feed health on made-up responses."""

from tests.helpers import bike_item, line_item, polls_df, response, responses_df, road_item
from transitlens.operators import feeds, kpis


def _feeds(spark, rows):
    df = responses_df(spark, rows)
    return feeds.road_disruptions_from_json(df), feeds.line_status_from_json(df), feeds.bike_rows(df)


ROWS = [
    # poll 1: three road items, lines with a two-status line and a NULL status, bikes
    response(1, 1, "road", 1, 200, [road_item("A", "Serious"), road_item("B", "Minimal"), road_item("C", "moderate")]),
    response(2, 1, "line", 1, 200, [line_item("amber", "Good Service"), line_item("bramble", "Minor Delays", "Part Closure"),
                                    {"id": "cobalt", "name": "Cobalt", "lineStatuses": [{}]},
                                    line_item("damson", "Planned Closure")]),
    response(3, 1, "bike", 1, 200, [bike_item("S1", [("NbBikes", "3")]), bike_item("S2", [("NbBikes", "4")]),
                                    bike_item("S3", [("NbBikes", "n/a")])]),
    # poll 2: road fails, lines all good
    response(4, 2, "road", 1, 503, ""),
    response(5, 2, "line", 1, 200, [line_item("amber", "Good Service")]),
    # poll 3: nothing usable at all
    response(6, 3, "line", 1, 200, "{oops"),
]


def test_scorecard_per_poll_with_zeros_for_missing_feeds(spark):
    road, line, bike = _feeds(spark, ROWS)
    card = {r.poll: r for r in kpis.ops_scorecard(polls_df(spark, [1, 2, 3, 4]), road, line, bike).collect()}
    assert set(card) == {1, 2, 3, 4}
    p1 = card[1]
    assert p1.road_disruption_count == 3
    assert p1.road_disruption_severity_index == round((2.0 + 0.5 + 0.5) / 3, 2)
    assert (p1.tube_lines_total, p1.tube_lines_delayed) == (5, 2)
    assert p1.tube_delay_rate_pct == 40.0
    assert (p1.bike_stations_total, p1.bike_stations_low_supply, p1.bike_stress_rate_pct) == (3, 1, 33.33)
    p2 = card[2]
    assert (p2.road_disruption_count, p2.road_disruption_severity_index, p2.tube_lines_total) == (0, 0.0, 1)
    for p in (3, 4):
        row = card[p]
        assert (row.road_disruption_count, row.tube_lines_total, row.bike_stations_total) == (0, 0, 0)
        assert (row.road_disruption_severity_index, row.tube_delay_rate_pct, row.bike_stress_rate_pct) == (0.0, 0.0, 0.0)


def test_rates_and_index_lie_in_range_on_real_tables(spark):
    from tests.conftest import tables_dir
    from transitlens.plans import catalog

    rows = catalog.transport_ops_refresh(spark, tables_dir("sf0.01")).collect()
    for r in rows:
        assert 0.0 <= r.tube_delay_rate_pct <= 100.0
        assert 0.0 <= r.bike_stress_rate_pct <= 100.0
        if r.road_disruption_count:
            assert 0.5 <= r.road_disruption_severity_index <= 3.0


def test_grouped_counts_add_up_and_are_ordered(spark):
    road, line, bike = _feeds(spark, ROWS)
    inc = kpis.incidents_by_severity(road).collect()
    assert sum(r.incidents for r in inc) == road.count()
    by_status = kpis.lines_by_status(line).collect()
    assert [(r.poll, r.status, r.line_count) for r in by_status][:2] == [(1, None, 1), (1, "Good Service", 1)]
    counts = {(r.poll, r.feed): r.row_count for r in kpis.row_counts(polls_df(spark, [1, 2]), road, line, bike).collect()}
    assert counts == {(1, "road"): 3, (1, "line"): 5, (1, "bike"): 3, (2, "road"): 0, (2, "line"): 1, (2, "bike"): 0}


def test_lowest_bike_stations_rank_unknown_counts_first(spark):
    items = [bike_item(f"S{i}", [("NbBikes", str(20 - i))]) for i in range(20)] + [bike_item("Z", [("NbBikes", "")])]
    bike = feeds.bike_rows(responses_df(spark, [response(1, 1, "bike", 1, 200, items)]))
    got = kpis.lowest_bike_stations(bike, n=15).orderBy("rank").collect()
    assert len(got) == 15
    assert (got[0].rank, got[0].bikepoint_id, got[0].bikes_available) == (1, "Z", None)
    assert [r.bikes_available for r in got[1:4]] == [1, 2, 3]
