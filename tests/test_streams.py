"""Stream jobs equal their batch reports, across restarts and replays.

Landing files are written by the test one after another (rows made up for
the tests or taken from the odd table set); each run processes what has
landed and stops, and a second run picks up only new files."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.helpers import T0, line_item, polls_df, response, responses_df, road_item
from transitlens import schemas
from transitlens.operators import  text
from transitlens.sources import curated, tables
from transitlens.streaming import feed_streams, text_streams


def _land(df, landing, name, mtime):
    """Write ``df`` as one Parquet file and move it into ``landing``."""
    staging = f"{landing}-staging-{name}"
    df.coalesce(1).write.parquet(staging)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(landing, exist_ok=True)
    dest = os.path.join(landing, f"{name}.parquet")
    os.rename(os.path.join(staging, part), dest)
    os.utime(dest, (mtime, mtime))


def _sorted(df, cols=None):
    rows = [tuple(r) for r in (df.select(*cols) if cols else df).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


FEED_ROWS = [
    response(1, 1, "road", 1, 404, "{}"),
    response(2, 1, "road", 2, 200, [road_item("A"), road_item("B", "Severe")]),
    response(3, 1, "line", 1, 200, [line_item("amber", "Good Service")]),
    response(4, 2, "road", 1, 200, [road_item("A")]),
    response(5, 2, "line", 1, 200, [line_item("amber", "Minor Delays", "Part Closure")]),
    response(6, 3, "line", 1, None, None),
]


def test_refresh_stream_stores_polls_together_and_empties_a_poll_that_lost_its_rows(spark, tmp_path):
    polls = polls_df(spark, [1, 2, 3])
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    found = [response(10 + p, p, "road", 2, 200, [road_item("A"), road_item("B")]) for p in (1, 2, 3)]
    # Made up: the first attempt of poll 2 lands last and shows that the poller had stopped there.
    for i, rows in enumerate([found, [response(2, 2, "road", 1, None, None)]]):
        _land(responses_df(spark, rows), landing, f"b{i}", 1_700_000_000 + i)
        feed_streams.start_ops_refresh_stream(spark, landing, polls, out, ckpt).awaitTermination()
    rows = feed_streams.read_stream_scorecard(spark, out).select("poll", "road_disruption_count")
    assert _sorted(rows) == [(1, 2), (2, 0), (3, 2)]
    road = curated.read_feed_rows(spark, f"{out}/{curated.ROAD_TABLE}", schemas.ROAD_ROWS)
    assert {r.poll for r in road.select("poll").collect()} == {1, 3}
    folders = [d for d in os.listdir(f"{out}/{curated.SCORECARD_TABLE}") if "=" in d]
    assert sorted(folders) == ["landing_batch=0", "landing_batch=1"]
    hours = polls.select(F.date_format("poll_time", "yyyyMMddHH")).distinct().count()
    assert len([d for d in os.listdir(f"{out}/{feed_streams.LANDED_TABLE}") if "=" in d]) == hours


def test_health_stream_stores_the_polls_of_a_batch_together(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(responses_df(spark, FEED_ROWS), landing, "b0", 1_700_000_000)
    feed_streams.start_feed_health_stream(spark, landing, polls_df(spark, [1, 2, 3]), out, str(tmp_path / "ckpt")).awaitTermination()
    assert feed_streams.read_stream_health(spark, out).count() == 3
    assert [d for d in os.listdir(f"{out}/{curated.HEALTH_TABLE}") if "=" in d] == ["landing_batch=0"]


def _gps_landing(spark, landing, n_files=4):
    pings = tables.read_gps(spark, tables_dir("odd"))
    ordered = pings.repartitionByRange(n_files, "received_at").sortWithinPartitions("received_at")
    staging = f"{landing}-staging"
    ordered.write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    parts = sorted(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
    for i, part in enumerate(parts):
        dest = os.path.join(landing, f"p{i:03d}.parquet")
        os.rename(os.path.join(staging, part), dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
    return pings, parts


def test_word_count_stream_equals_batch(spark, tmp_path):
    lines = tables.read_notice_lines(spark, tables_dir("odd"))
    landing = str(tmp_path / "landing")
    for i in range(3):
        _land(lines.where(F.col("line_no") % 3 == i), landing, f"t{i}", 1_700_000_000 + i)
    text_streams.start_word_count_stream(spark, landing, str(tmp_path / "wc"), str(tmp_path / "c"),
                                         max_files_per_trigger=1).awaitTermination()
    assert _sorted(spark.read.parquet(str(tmp_path / "wc"))) == _sorted(text.word_count(lines))


def _ping(i, minute, vehicle, late=0.0, speed=50.0, lat=51.5):
    when = T0 + dt.timedelta(minutes=minute)
    return i, when, lat, 0.0, speed, vehicle, "z", when + dt.timedelta(minutes=late)
