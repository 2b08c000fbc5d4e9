"""Choosing, validating and flattening landed responses.

All response bodies below are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import bike_item, line_item, response, responses_df, road_item
from transitlens.functions import values
from transitlens.operators import feeds, responses


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_successful_response_skips_http_errors_and_stops_at_transport_error(spark):
    rows = [
        response(1, 1, "road", 1, 404, {"message": "no"}),
        response(2, 1, "road", 2, 200, [road_item("A")]),
        response(3, 1, "road", 3, 200, [road_item("B")]),
        response(4, 2, "road", 1, None, None),
        response(5, 2, "road", 2, 200, [road_item("C")]),
        response(6, 3, "road", 1, 500, "<html>down</html>"),
        response(7, 3, "road", 2, 503, ""),
        response(2, 1, "road", 2, 200, [road_item("A")]),  # an exact copy
    ]
    got = responses.first_successful_response(responses_df(spark, rows))
    assert _rows(got, "poll", "feed", "response_id", "attempt", "status_code") == [
        (1, "road", 2, 2, 200),
        (2, "road", 4, 1, None),
    ]


def test_usable_responses_accepts_only_arrays_of_objects(spark):
    bodies = {
        1: [road_item("A"), road_item("B")],
        2: [],
        3: {"$type": "ApiError", "message": "Rate limit exceeded"},
        4: '[{"id": "A"}, {"id": "B"',
        5: "{oops",
        6: "",
        7: [road_item("A"), None],
        8: [road_item("A"), 5],
        9: "<html><body>Service Unavailable</body></html>",
        10: '  [ {"id": "A"} ]\n',
    }
    rows = [response(p, p, "road", 1, 200, b) for p, b in bodies.items()]
    got = responses.usable_responses(responses_df(spark, rows))
    assert _rows(got, "poll", "n_items") == [(1, 2), (2, 0), (10, 1)]


def test_road_rows_keep_text_exactly_and_null_blank_values(spark):
    comment = 'Lane "A", closed;\r\nuse B — diversión  '
    items = [
        road_item("A", comments=comment),
        {"id": "B", "severity": "", "category": None, "lastModifiedTime": "2026-03-01T10:00:00.000Z"},
        {"id": 17, "severity": "Serious ", "lastModifiedTime": "yesterday"},
    ]
    rows = [response(1, 1, "road", 1, 200, items, url="https://api.example/Road/all/Disruption")]
    got = feeds.road_disruptions_from_json(responses_df(spark, rows)).orderBy("pos").collect()
    assert [r.pos for r in got] == [0, 1, 2]
    assert got[0].comments == comment
    assert got[0].last_modified == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert (got[1].severity, got[1].category, got[1].location) == (None, None, None)
    assert got[1].last_modified == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert (got[2].disruption_id, got[2].severity, got[2].last_modified) == ("17", "Serious ", None)
    assert {r.endpoint_used for r in got} == {"https://api.example/Road/all/Disruption"}
    assert {r.data_source for r in got} == {"TfL_RoadDisruption"}


def test_line_rows_walk_lines_then_statuses(spark):
    items = [
        line_item("amber", "Good Service"),
        line_item("bramble", "Minor Delays", "Part Closure"),
        {"id": "cobalt", "name": "Cobalt", "lineStatuses": []},
        {"id": "damson", "name": "Damson", "lineStatuses": None},
        {"id": "ember", "name": "Ember"},
        line_item("fennel", "good service "),
    ]
    rows = [response(1, 1, "line", 1, 200, items)]
    got = feeds.line_status_from_json(responses_df(spark, rows)).orderBy("pos")
    assert [(r.pos, r.line_id, r.status) for r in got.collect()] == [
        (0, "amber", "Good Service"),
        (1, "bramble", "Minor Delays"),
        (2, "bramble", "Part Closure"),
        (3, "fennel", "good service "),
    ]


def test_bike_rows_pivot_properties_last_key_wins_and_cast(spark):
    items = [
        bike_item("S1", [("NbBikes", "2"), ("NbBikes", "3.7"), ("NbDocks", "20"), ("NbEmptyDocks", " 7 "),
                         ("Locked", "TRUE"), ("Temporary", "false"), ("InstallDate", "1472729931445")]),
        bike_item("S2", [("NbBikes", "n/a"), ("NbDocks", ""), ("NbEmptyDocks", "1e3"), ("Locked", "yes")], lat=None),
        {"id": "S3", "commonName": "No properties", "lat": 51.0, "lon": 0.1},
        bike_item("S4", [("NbBikes", "-2.9"), ("NbDocks", "99999999999")]),
    ]
    rows = [response(1, 1, "bike", 1, 200, items)]
    raw = feeds.bike_points_from_json(responses_df(spark, rows)).orderBy("pos").collect()
    assert raw[0].bikes_available == "3.7" and raw[0].empty_docks == " 7 "
    assert raw[1].docks_total is None and raw[1].lat is None
    typed = feeds.bike_rows(responses_df(spark, rows)).orderBy("pos").collect()
    assert [(r.bikes_available, r.empty_docks, r.docks_total, r.locked, r.temporary) for r in typed] == [
        (3, 7, 20, True, False),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (-2, None, None, None, None),
    ]
    assert typed[0].install_date == "1472729931445"


def test_feed_fallback_uses_line_rows_only_for_polls_without_road_rows(spark):
    rows = [
        response(1, 1, "road", 1, 200, [road_item("A")]),
        response(2, 1, "line", 1, 200, [line_item("amber", "Good Service")]),
        response(3, 2, "road", 1, 200, []),
        response(4, 2, "line", 1, 200, [line_item("amber", "Severe Delays")]),
        response(5, 3, "road", 1, 503, ""),
    ]
    df = responses_df(spark, rows)
    got = feeds.feed_fallback(feeds.road_disruptions_from_json(df), feeds.line_status_from_json(df))
    assert _rows(got, "poll", "data_source", "disruption_id", "status") == [
        (1, "TfL_RoadDisruption", "A", None),
        (2, "TfL_LineStatus", None, "Severe Delays"),
    ]


def test_response_outcomes_counts_copies_once(spark):
    rows = [
        response(1, 1, "road", 1, 404, "{}"),
        response(2, 1, "road", 2, 200, [road_item("A")]),
        response(2, 1, "road", 2, 200, [road_item("A")]),
        response(3, 2, "road", 1, None, None),
        response(4, 3, "road", 1, 200, "{oops"),
    ]
    got = responses.response_outcomes(responses_df(spark, rows))
    assert _rows(got, "outcome", "attempts", "polls") == [
        ("bad_body", 1, 1), ("http_error", 1, 1), ("transport_error", 1, 1), ("usable", 1, 1),
    ]



def test_only_standard_json_arrays_are_usable(spark):
    bodies = ['[{"id":"A"}] x ]', '[{"id":"A"}][{"id":"B"}]', "[{'id':'A'}]", '[{"id":NaN}]', '[{"id":"A"}],"x":[1]',
              '[{"id":"A"}],[]', '[{"id":"A"}]]', '{"id":"A"}', "", "null", '[1]', '[[]]',
              ' [ ] ', '[{"id":"A"},{}]\n']
    df = responses_df(spark, [response(i, i, "road", 1, 200, b) for i, b in enumerate(bodies)])
    got = {r.poll: r.n_items for r in responses.usable_responses(df).collect()}
    assert got == {12: 0, 13: 2}
    assert {r.poll for r in feeds.road_disruptions_from_json(df).collect()} == {13}


def test_values_in_place_of_text_keep_their_characters(spark):
    odd = {"1.50": "1.50", "1e3": "1e3", "-0": "-0", "12345678901234567890.10": "12345678901234567890.10", "true": "true", "null": None,
           '{"a": 1}': '{"a": 1}', '[ "x\\"]", {"id" : [1.0, "\\\\"]} ]': '[ "x\\"]", {"id" : [1.0, "\\\\"]} ]', "{\n\t}": "{\n\t}",
           '"say \\"id\\": 1.50,"': 'say "id": 1.50,', '""': None}
    items = [f'{{"id" : {v}, "other": {{"id": 1.50}}, "comments":{v}}}' for v in odd]
    broken = ["01", "1.", "{oops}", '{"a": 1', "+1"]
    bodies = ["[" + ", ".join(items) + "]", *(f'[{{"id": {v}}}]' for v in broken)]
    df = responses_df(spark, [response(i, i, "road", 1, 200, b) for i, b in enumerate(bodies)])
    got = feeds.road_disruptions_from_json(df).orderBy("poll", "pos").collect()
    assert [(r.poll, r.disruption_id, r.comments) for r in got] == [(0, v, v) for v in odd.values()]
    assert {r.poll for r in responses.usable_responses(df).collect()} == {0}


def test_property_numbers_keep_their_characters(spark):
    bike = '[{"id": 7.0, "lat": 51.50, "additionalProperties": [{"key": "NbBikes", "value": 1e3}, {"key": "NbDocks", "value": 20.0}]}]'
    df = responses_df(spark, [response(1, 1, "bike", 1, 200, bike)])
    row = feeds.bike_points_from_json(df).first()
    assert (row.bikepoint_id, row.lat, row.bikes_available, row.docks_total) == ("7.0", 51.5, "1e3", "20.0")
    typed = feeds.bike_rows(df).first()
    assert (typed.bikes_available, typed.docks_total) == (None, 20)


def test_bodies_are_parsed_once(spark):
    df = responses.usable_responses(responses_df(spark, [response(1, 1, "road", 1, 200, [road_item("A")])]))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_counts_are_cut_and_instants_read_in_every_utc_form(spark):
    numbers = {"3.9999999999": 3, "-0.9999999999": 0, "2147483647.9999999999": 2147483647, "2147483648": None,
               ".5": 0, "+7.": 7, " 12 ": 12, "-3.7": -3, ".": None, "-": None, "": None, "1e3": None, "n/a": None}
    df = spark.createDataFrame(list(numbers.items()), "text string, want int")
    for r in df.withColumn("got", values.decimal_text_to_int(F.col("text"))).collect():
        assert r.got == r.want, r
    ten = dt.datetime(2026, 3, 1, 10)
    instants = {"2026-03-01T10:00:00Z": ten, "2026-03-01T10:00Z": ten, "2026-03-01T10:00:00+00:00": ten,
                "2026-03-01T10:00:00.1234567Z": ten.replace(microsecond=123456), "2026-03-01T10:00:00": None,
                "2026-03-01T10:00:00.000Z": ten, "2026-03-01T10:00:00+01:00": None, "2026-02-30T10:00:00Z": None}
    df = spark.createDataFrame(list(instants.items()), "text string, want timestamp_ntz")
    for r in df.withColumn("got", values.utc_text_to_timestamp(F.col("text"))).collect():
        assert r.got == r.want, r


def test_usable_responses_without_rows_keep_their_poll(spark):
    no_status = {"id": "central", "name": "Central", "lineStatuses": []}
    rows = [response(1, 1, "road", 1, 200, []), response(2, 2, "road", 1, 200, [road_item("A"), road_item("B")]),
            response(3, 3, "road", 1, 200, {"message": "no list"}), response(4, 1, "line", 1, 200, [no_status]),
            response(5, 2, "line", 1, 200, "[{")]
    df = responses_df(spark, rows)
    assert sorted((r.poll, r.pos, r.disruption_id) for r in feeds.road_disruptions_from_json(df, keep_empty=True).collect()) == [
        (1, 0, None), (2, 0, "A"), (2, 1, "B")]
    assert [(r.poll, r.pos, r.line_id) for r in feeds.line_status_from_json(df, keep_empty=True).collect()] == [(1, 0, None)]
