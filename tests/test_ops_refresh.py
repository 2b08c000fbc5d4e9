"""The operations refresh job: curated partitions per poll, replaced only
for the polls processed; reruns change nothing.  Responses are made up for
the tests."""

import os

from pyspark.sql import functions as F

from tests.helpers import bike_item, line_item, polls_df, response, responses_df, road_item
from transitlens import schemas
from transitlens.plans import ops_refresh
from transitlens.sources import curated

ROWS = [
    response(1, 1, "road", 1, 200, [road_item("A"), road_item("B", "Severe")]),
    response(2, 1, "line", 1, 200, [line_item("amber", "Good Service")]),
    response(3, 1, "bike", 1, 200, [bike_item("S1", [("NbBikes", "2")])]),
    response(4, 2, "road", 1, 503, ""),
    response(5, 2, "line", 1, 200, [line_item("amber", "Severe Delays")]),
    response(6, 3, "road", 1, 200, [road_item("C")]),
]


def _table(spark, root, name, schema):
    return sorted(tuple(r) for r in curated.read_poll_partitions(spark, curated.table_dir(root, name), schema).collect())


def _partitions(root, name):
    path = curated.table_dir(root, name)
    return sorted(d for d in os.listdir(path) if d.startswith("poll=")) if os.path.isdir(path) else []


def test_refresh_writes_only_processed_polls_and_is_repeatable(spark, tmp_path):
    root = str(tmp_path / "curated")
    responses = responses_df(spark, ROWS)
    first = ops_refresh.refresh_operations(spark, responses, polls_df(spark, [1, 2]), root).collect()
    assert sorted(r.poll for r in first) == [1, 2]
    assert _partitions(root, curated.ROAD_TABLE) == ["poll=1"]
    assert _partitions(root, curated.LINE_TABLE) == ["poll=1", "poll=2"]
    assert _partitions(root, curated.BIKE_TABLE) == ["poll=1"]

    card = {r.poll: r for r in ops_refresh.refresh_operations(spark, responses, polls_df(spark, [3]), root).collect()}
    assert list(card) == [3] and card[3].road_disruption_count == 1
    assert _partitions(root, curated.ROAD_TABLE) == ["poll=1", "poll=3"]

    before = [_table(spark, root, n, s) for n, s in
              ((curated.ROAD_TABLE, schemas.ROAD_ROWS), (curated.LINE_TABLE, schemas.LINE_ROWS),
               (curated.BIKE_TABLE, schemas.BIKE_ROWS))]
    again = ops_refresh.refresh_operations(spark, responses, polls_df(spark, [1, 2, 3]), root)
    after = [_table(spark, root, n, s) for n, s in
             ((curated.ROAD_TABLE, schemas.ROAD_ROWS), (curated.LINE_TABLE, schemas.LINE_ROWS),
              (curated.BIKE_TABLE, schemas.BIKE_ROWS))]
    assert before == after
    rows = {r.poll: r for r in again.collect()}
    assert (rows[1].road_disruption_count, rows[1].tube_lines_delayed, rows[1].bike_stations_low_supply) == (2, 0, 1)
    assert (rows[2].road_disruption_count, rows[2].tube_lines_delayed) == (0, 1)
    assert again.where(F.col("poll") == 2).first().tube_delay_rate_pct == 100.0


def test_a_feed_that_turns_unusable_loses_its_rows(spark, tmp_path):
    root, fresh = str(tmp_path / "curated"), str(tmp_path / "fresh")
    polls = polls_df(spark, [1, 3])
    ops_refresh.refresh_operations(spark, responses_df(spark, ROWS), polls, root).collect()
    # A transport error of an earlier attempt lands late.
    late = responses_df(spark, [*ROWS, response(7, 1, "road", 0, None, None)])
    again = ops_refresh.refresh_operations(spark, late, polls_df(spark, [1]), root).collect()
    assert again == ops_refresh.refresh_operations(spark, late, polls_df(spark, [1]), fresh).collect()
    assert again[0].road_disruption_count == 0
    kept = ops_refresh.read_curated(spark, root)
    assert [r.poll for r in kept.road.collect()] == [3] and kept.bike.count() == 1
