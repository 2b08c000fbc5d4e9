"""Staff-line parsing, word counts and the CSV / text / Parquet writers.

Staff names and comments below are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import response, responses_df, road_item
from transitlens import schemas
from transitlens.operators import feeds, text
from transitlens.plans import text_jobs
from transitlens.sources import csv_io, curated, text_io
from transitlens.sources.csv_io import read_csv_snapshots, write_csv_snapshots

STAFF = [
    (1, "name,dept,salary"),
    (2, "Ann Lee,Doctor,45000"),
    (3, "Bob,Doctor,40000"),
    (4, "Cy,doctor,90000"),
    (5, "Di, Doctor,90000"),
    (6, '"Eve, Jr",Doctor,50000'),
    (7, "Fay,Doctor, 41000 ,extra"),
    (8, "Gus,Doctor,40000.50"),
    (9, ""),
    (10, "Hal,Doctor"),
    (11, "Ivy,Doctor,99999999999999999999"),
    (12, "Jo,Doctor,-5"),
    (13, "Ann Lee,Doctor,45000"),
]


def test_parse_delimited_lenient(spark):
    parsed = {r.line_no: r for r in text.parse_delimited(spark.createDataFrame(STAFF, schemas.TEXT_LINES)).collect()}
    assert (parsed[2].name, parsed[2].dept, parsed[2].salary) == ("Ann Lee", "Doctor", 45000)
    assert parsed[1].salary is None
    assert (parsed[6].name, parsed[6].dept, parsed[6].salary) == ('"Eve', ' Jr"', None)
    assert parsed[7].salary == 41000
    assert parsed[8].salary is None
    assert (parsed[9].name, parsed[9].dept, parsed[9].salary) == ("", None, None)
    assert (parsed[10].dept, parsed[10].salary) == ("Doctor", None)
    assert parsed[11].salary is None
    assert parsed[12].salary == -5


def test_employee_filter_is_exact_and_strict(spark):
    parsed = text.parse_delimited(spark.createDataFrame(STAFF, schemas.TEXT_LINES))
    names = sorted(r.name for r in text.employee_names(parsed).collect())
    assert names == ["Ann Lee", "Ann Lee", "Fay"]


def test_employee_text_job_round_trip_and_strict_mode(spark, tmp_path):
    lines = spark.createDataFrame(STAFF, schemas.TEXT_LINES)
    names = sorted(r.name for r in text_jobs.employee_text_job(spark, lines, str(tmp_path / "staff")).collect())
    assert names == ["Ann Lee", "Ann Lee", "Fay"]
    with pytest.raises(Exception, match="malformed staff line"):
        text_jobs.employee_text_job(spark, lines, str(tmp_path / "staff"), strict=True).collect()
    good = spark.createDataFrame([(1, "A,Doctor,50000"), (2, "B,Nurse, 30000")], schemas.TEXT_LINES)
    assert [r.name for r in text_jobs.employee_text_job(spark, good, str(tmp_path / "staff"), strict=True).collect()] == ["A"]


def test_word_count_splits_on_single_spaces(spark):
    lines = spark.createDataFrame(
        [(1, "the  cat,"), (2, ""), (3, " The\tcat "), (4, "café café the")], schemas.TEXT_LINES)
    got = [(r.word, r["count"]) for r in text.word_count_sorted(lines).collect()]
    assert got == sorted([("", 4), ("the", 2), ("cat,", 1), ("The\tcat", 1), ("café", 1), ("café", 1)])
    top = text.top_words(lines, n=2).collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "", 4), (2, "the", 2)]


def test_csv_snapshots_round_trip_and_replace_only_written_polls(spark, tmp_path):
    tricky = 'He said "stop", then\r\nleft;\nnext line  '
    rows = [
        response(1, 1, "road", 1, 200, [road_item("A", comments=tricky), road_item("B", comments=" lead")]),
        response(2, 2, "road", 1, 200, [road_item("C", comments="ümläut — dash")]),
    ]
    road = feeds.road_disruptions_from_json(responses_df(spark, rows))
    path = str(tmp_path / "csv")
    write_csv_snapshots(road, path)
    back = read_csv_snapshots(spark, path, schemas.ROAD_ROWS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in road.collect())
    write_csv_snapshots(road.where("poll = 2").withColumn("severity", F.lit("Severe")), path)
    again = {(r.poll, r.disruption_id): r.severity for r in read_csv_snapshots(spark, path, schemas.ROAD_ROWS).collect()}
    assert again == {(1, "A"): "Moderate", (1, "B"): "Moderate", (2, "C"): "Severe"}


def test_poll_partitions_overwrite_only_written_polls(spark, tmp_path):
    rows = [response(p, p, "road", 1, 200, [road_item(f"X{p}")]) for p in (1, 2, 3)]
    road = feeds.road_disruptions_from_json(responses_df(spark, rows))
    path = str(tmp_path / "road")
    curated.write_poll_partitions(road, path)
    curated.write_poll_partitions(road.where("poll = 3"), path)
    curated.write_poll_partitions(road.where("poll = 3"), path)
    back = curated.read_poll_partitions(spark, path, schemas.ROAD_ROWS)
    assert sorted(r.disruption_id for r in back.collect()) == ["X1", "X2", "X3"]
    missing = curated.read_poll_partitions(spark, str(tmp_path / "never"), schemas.ROAD_ROWS)
    assert missing.count() == 0


def test_a_poll_is_one_file_however_its_rows_are_spread(spark, tmp_path):
    rows = spark.range(0, 60, numPartitions=3).select((F.col("id") % 4).alias("poll"), "id")
    curated.write_poll_partitions(rows, str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t"))
    assert back.count() == 60
    assert back.select("_metadata.file_path").distinct().count() == 4


def test_text_lines_keep_carriage_returns(spark, tmp_path):
    lines = spark.createDataFrame([("Al\rBo,Doctor,50000",), ("",)], "value string")
    text_io.write_text_lines(lines, "value", str(tmp_path / "t"))
    assert sorted(r.value for r in text_io.read_text_lines(spark, str(tmp_path / "t")).collect()) == [
        "", "Al\rBo,Doctor,50000"]


def test_flat_snapshots_are_read_by_header_and_named_by_time(spark, tmp_path):
    # Made-up snapshots.
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "roads_20260412_101519_751676.csv").write_text(
        'severity,disruption_id,comments,last_modified\nSevere,D1,"two\nlines",2026-04-12T09:00:00Z\n')
    (row,) = csv_io.read_flat_snapshots(spark, str(tmp_path / "a"), schemas.ROAD_ROWS).collect()
    taken = dt.datetime(2026, 4, 12, 10, 15, 19, 751676) - dt.datetime(1970, 1, 1)
    assert row.poll == taken // dt.timedelta(microseconds=1)
    assert (row.severity, row.disruption_id, row.comments, row.category) == ("Severe", "D1", "two\nlines", None)
    assert row.last_modified == dt.datetime(2026, 4, 12, 9)
    assert row.snapshot_time == dt.datetime(2026, 4, 12, 10, 15, 19, 751676)
    with pytest.raises(Exception, match="roads_20260412_101519_751676.csv does not fit"):
        csv_io.read_flat_snapshots(spark, str(tmp_path / "a"), schemas.LINE_ROWS).collect()


def test_flat_snapshots_may_order_their_columns_differently(spark, tmp_path):
    # Made-up snapshots.
    (tmp_path / "lines_20260412_101519_000001.csv").write_text("line_id,status\nred,Good\nblue,Closed\n")
    (tmp_path / "lines_20260412_101519_000002.csv").write_text("status,line_id\nGood,red\n")
    rows = csv_io.read_flat_snapshots(spark, str(tmp_path), schemas.LINE_ROWS).orderBy("poll", "pos").collect()
    assert [(r.pos, r.line_id, r.status) for r in rows] == [(0, "red", "Good"), (1, "blue", "Closed"), (0, "red", "Good")]
